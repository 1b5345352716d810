WITH money AS (
    SELECT 'bens_candidato' AS dominio, ano, sq_candidato, vr_bem_candidato AS cell, copies
    FROM (SELECT * EXCLUDE (ingestion_date), count(*) AS copies FROM bens_candidato GROUP BY ALL)
    UNION ALL
    SELECT 'prestacao_contas', ano, sq_candidato, vr_despesa_contratada, copies
    FROM (SELECT * EXCLUDE (ingestion_date), count(*) AS copies FROM prestacao_contas GROUP BY ALL)
),
distinct_rows AS (
    SELECT dominio, ano, sq_candidato, copies,
           nullif(nullif(try_cast(
               regexp_extract(replace(cell, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
               AS DECIMAL(38, 4)), -1), -3) AS amount
    FROM money
    UNION ALL
    SELECT 'votacao_nominal', ano, sq_candidato, copies,
           try_cast(regexp_extract(qt_votos_nominais, '^ *[+-]?\d+ *$') AS BIGINT)
    FROM (SELECT * EXCLUDE (ingestion_date), count(*) AS copies FROM votacao_nominal GROUP BY ALL)
)
SELECT dominio, ano,
       nullif(nullif(nullif(sq_candidato, '#NULO'), '#NULO#'), '#NE') AS sq_candidato,
       count(*) AS repeated_rows,
       sum(copies - 1)::BIGINT AS surplus_rows,
       max(copies) AS most_copies,
       try_cast(coalesce(sum(amount * (copies - 1)), 0) AS DECIMAL(25, 2)) AS surplus_total
FROM distinct_rows
WHERE copies > 1
GROUP BY 1, 2, 3
