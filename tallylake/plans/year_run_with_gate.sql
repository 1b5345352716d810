WITH stacked (dominio, ano, sq_candidato, amount, nm_candidato) AS (
    SELECT 'candidatos', ano, sq_candidato, vr_despesa_max_campanha, nm_candidato FROM candidates
    UNION ALL SELECT 'bens_candidato', ano, sq_candidato, vr_bem_candidato, '' FROM assets
    UNION ALL SELECT 'votacao_nominal', ano, sq_candidato, NULL, nm_candidato FROM votes
    UNION ALL SELECT 'prestacao_contas', ano, sq_candidato, vr_despesa_contratada, nm_candidato FROM expenses
),
checked AS (
    SELECT ano, dominio,
           20 * count(sq_candidato) >= 19 * count(*) AS accepted,
           coalesce(min(amount) < 0, false)::INTEGER + (count(nm_candidato) < count(*))::INTEGER AS errors
    FROM stacked
    GROUP BY ALL
),
years AS (
    SELECT ano,
           ['candidatos', 'bens_candidato', 'votacao_nominal', 'prestacao_contas'] AS domains,
           coalesce(list(dominio) FILTER (accepted), []) AS passing,
           sum(errors)::INTEGER AS errors
    FROM checked
    GROUP BY ano
),
outcomes AS (
    SELECT *, [domain FOR domain IN domains IF NOT list_contains(passing, domain)][1] AS failed_domain,
           CASE WHEN len(passing) < 4 THEN 'clean_failed' WHEN errors > 0 THEN 'quality_failed' ELSE 'published' END AS outcome
    FROM years
)
SELECT outcomes.ano, outcome, failed_domain,
       coalesce(list_position(domains, failed_domain) - 1, 4)::INTEGER AS silver_domains,
       CASE WHEN failed_domain IS NULL THEN errors END AS quality_errors,
       count(campaigns.ano) AS gold_rows,
       coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS gold_spending
FROM outcomes LEFT JOIN campaigns ON campaigns.ano = outcomes.ano AND outcome = 'published'
GROUP BY ALL
