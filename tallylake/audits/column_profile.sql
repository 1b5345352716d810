WITH cells AS (
    SELECT 'candidatos' AS dominio, *
    FROM candidatos UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ano, ingestion_date))))
    UNION ALL SELECT 'bens_candidato', *
    FROM bens_candidato UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ano, ingestion_date))))
    UNION ALL SELECT 'prestacao_contas', *
    FROM prestacao_contas UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ano, ingestion_date))))
    UNION ALL SELECT 'votacao_nominal', *
    FROM votacao_nominal UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ano, ingestion_date))))
    UNION ALL SELECT 'receitas', *
    FROM receitas UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ano, ingestion_date))))
),
classified AS (
    SELECT *,
           try_cast(regexp_extract(replace(cell, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS amount,
           regexp_extract(cell, '^ *[+-]?\d+ *$') AS digits,
           regexp_extract(cell, '^\d\d/\d\d/\d{4}$') AS day_first,
           CASE WHEN cell IS NULL THEN 'raw_nulls'
                WHEN cell IN ('#NULO', '#NULO#', '#NE') THEN 'text_markers'
                WHEN starts_with(column_name, 'vr_') AND isfinite(amount) IS NOT TRUE THEN 'malformed'
                WHEN starts_with(column_name, 'qt_') AND try_cast(digits AS BIGINT) IS NULL THEN 'malformed'
                WHEN column_name = 'nr_turno' AND try_cast(digits AS INTEGER) IS NULL THEN 'malformed'
                WHEN starts_with(column_name, 'dt_') AND try_strptime(day_first, '%d/%m/%Y') IS NULL THEN 'malformed'
                WHEN starts_with(column_name, 'vr_') AND amount IN (-1, -3) THEN 'number_markers'
                ELSE 'kept' END AS class
    FROM cells
)
SELECT dominio, ano, column_name,
       count(*) AS row_count,
       count(*) FILTER (class = 'raw_nulls') AS raw_nulls,
       count(*) FILTER (class = 'text_markers') AS text_markers,
       count(*) FILTER (class = 'malformed') AS malformed,
       count(*) FILTER (class = 'number_markers') AS number_markers,
       count(*) FILTER (class = 'kept') AS kept,
       max(length(cell))::INTEGER AS max_length
FROM classified
GROUP BY ALL
