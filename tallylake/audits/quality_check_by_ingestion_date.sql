WITH tests (dominio, ingestion_date, column_name, broken) AS (
    SELECT 'candidatos', ingestion_date, 'vr_despesa_max_campanha', vr_despesa_max_campanha < 0 FROM candidates
    UNION ALL SELECT 'candidatos', ingestion_date, 'nm_candidato', nm_candidato IS NULL FROM candidates
    UNION ALL SELECT 'bens_candidato', ingestion_date, 'vr_bem_candidato', vr_bem_candidato < 0 FROM assets
    UNION ALL SELECT 'prestacao_contas', ingestion_date, 'vr_despesa_contratada', vr_despesa_contratada < 0 FROM expenses
    UNION ALL SELECT 'prestacao_contas', ingestion_date, 'nm_candidato', nm_candidato IS NULL FROM expenses
    UNION ALL SELECT 'votacao_nominal', ingestion_date, 'nm_candidato', nm_candidato IS NULL FROM votes
    UNION ALL SELECT 'receitas', ingestion_date, 'vr_receita', vr_receita < 0 FROM receipts
    UNION ALL SELECT 'receitas', ingestion_date, 'nm_candidato', nm_candidato IS NULL FROM receipts
),
findings AS (
    SELECT dominio, ingestion_date,
           CASE WHEN column_name = 'nm_candidato' THEN 'not_null' ELSE 'non_negative' END AS rule,
           column_name,
           count(*) AS rows_checked,
           count(*) FILTER (broken) AS violations
    FROM tests
    GROUP BY ALL
)
SELECT *, violations = 0 AS passed,
       (count(*) FILTER (violations > 0) OVER delivery)::INTEGER AS delivery_errors,
       max(violations) OVER delivery = 0 AS delivery_passed
FROM findings
WINDOW delivery AS (PARTITION BY dominio, ingestion_date)
