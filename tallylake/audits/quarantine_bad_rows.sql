WITH parsed AS (
    SELECT *, try_cast(
        regexp_extract(replace(vr_despesa_contratada, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
        AS DECIMAL(38, 4)) AS amount
    FROM prestacao_contas
)
SELECT ano, ingestion_date, sq_despesa, sq_candidato, nm_candidato, vr_despesa_contratada,
       concat_ws(',',
           CASE WHEN coalesce(sq_candidato, '#NE') IN ('#NULO', '#NULO#', '#NE') THEN 'null_key' END,
           CASE WHEN coalesce(nm_candidato, '#NE') IN ('#NULO', '#NULO#', '#NE') THEN 'null_name' END,
           CASE WHEN vr_despesa_contratada NOT IN ('#NULO', '#NULO#', '#NE') AND amount IS NULL THEN 'malformed_amount' END,
           CASE WHEN amount < 0 AND amount NOT IN (-1, -3) THEN 'negative_amount' END
       ) AS reasons
FROM parsed
WHERE reasons <> ''
