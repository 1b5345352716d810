WITH facts (dominio, ano, sq_candidato, nr_turno, amount) AS (
    SELECT 'bens_candidato', ano, sq_candidato, 1, vr_bem_candidato FROM assets
    UNION ALL SELECT 'prestacao_contas', ano, sq_candidato, 1, vr_despesa_contratada FROM expenses
    UNION ALL SELECT 'votacao_nominal', ano, sq_candidato, nr_turno, qt_votos_nominais FROM votes
),
published (dominio, ano, amount) AS (
    SELECT 'bens_candidato', ano, sum(total_vr_bem_candidato) FROM campaigns GROUP BY ano
    UNION ALL SELECT 'prestacao_contas', ano, sum(total_vr_despesa_contratada) FROM campaigns GROUP BY ano
    UNION ALL SELECT 'votacao_nominal', ano, sum(total_qt_votos_nominais)::DECIMAL(38, 2) FROM campaigns GROUP BY ano
),
fates AS (
    SELECT facts.ano, dominio,
           CASE WHEN nr_turno IS DISTINCT FROM 1 THEN 'other_round'
                WHEN facts.sq_candidato IS NULL THEN 'null_key'
                WHEN register.ano IS NULL THEN 'orphan'
                ELSE 'counted' END AS fate,
           count(*) AS row_count,
           count(DISTINCT facts.sq_candidato) AS distinct_keys,
           try_cast(coalesce(sum(amount), 0) AS DECIMAL(25, 2)) AS total
    FROM facts LEFT JOIN register USING (ano, sq_candidato)
    GROUP BY ALL
)
SELECT fates.*,
       CASE WHEN fate = 'counted' THEN coalesce(amount, 0)::DECIMAL(25, 2) END AS gold_total,
       try_cast(total - gold_total AS DECIMAL(25, 2)) AS difference
FROM fates LEFT JOIN published USING (dominio, ano)
