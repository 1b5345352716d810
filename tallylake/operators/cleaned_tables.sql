-- The raw tables with markers as nulls, trimmed names, exact amounts, integers and the receipt date.
candidates AS (
    SELECT * REPLACE (
        trim(nm_candidato, ' ') AS nm_candidato,
        try_cast(regexp_extract(nr_turno, '^ *[+-]?\d+ *$') AS INTEGER) AS nr_turno,
        nullif(nullif(try_cast(
            regexp_extract(replace(vr_despesa_max_campanha, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
            AS DECIMAL(38, 4)), -1), -3) AS vr_despesa_max_campanha
    )
    FROM (
        SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
               ano, ingestion_date
        FROM candidatos
    )
),
assets AS (
    SELECT * REPLACE (
        nullif(nullif(try_cast(
            regexp_extract(replace(vr_bem_candidato, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
            AS DECIMAL(38, 4)), -1), -3) AS vr_bem_candidato
    )
    FROM (
        SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
               ano, ingestion_date
        FROM bens_candidato
    )
),
expenses AS (
    SELECT * REPLACE (
        trim(nm_candidato, ' ') AS nm_candidato,
        nullif(nullif(try_cast(
            regexp_extract(replace(vr_despesa_contratada, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
            AS DECIMAL(38, 4)), -1), -3) AS vr_despesa_contratada
    )
    FROM (
        SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
               ano, ingestion_date
        FROM prestacao_contas
    )
),
votes AS (
    SELECT * REPLACE (
        trim(nm_candidato, ' ') AS nm_candidato,
        try_cast(regexp_extract(nr_turno, '^ *[+-]?\d+ *$') AS INTEGER) AS nr_turno,
        try_cast(regexp_extract(qt_votos_nominais, '^ *[+-]?\d+ *$') AS BIGINT) AS qt_votos_nominais,
        try_cast(regexp_extract(qt_votos_nominais_validos, '^ *[+-]?\d+ *$') AS BIGINT) AS qt_votos_nominais_validos
    )
    FROM (
        SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
               ano, ingestion_date
        FROM votacao_nominal
    )
),
receipts AS (
    SELECT * REPLACE (
        trim(nm_candidato, ' ') AS nm_candidato,
        try_strptime(regexp_extract(dt_receita, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS dt_receita,
        nullif(nullif(try_cast(
            regexp_extract(replace(vr_receita, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
            AS DECIMAL(38, 4)), -1), -3) AS vr_receita
    )
    FROM (
        SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
               ano, ingestion_date
        FROM receitas
    )
),
seats AS (
    SELECT * REPLACE (try_cast(regexp_extract(qt_vaga, '^ *[+-]?\d+ *$') AS BIGINT) AS qt_vaga)
    FROM (
        SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
               ano, ingestion_date
        FROM vagas
    )
),
alliances AS (
    SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (ano, ingestion_date)), '#NULO'), '#NULO#'), '#NE'),
           ano, ingestion_date
    FROM coligacoes
),
-- The dates that silver keeps as text.
dated_expenses AS (
    SELECT *, try_strptime(regexp_extract(dt_despesa, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS spent_on
    FROM expenses
),
dated_candidates AS (
    SELECT *, try_strptime(regexp_extract(dt_nascimento, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS born
    FROM candidates
)
