WITH pairs (ano, ds_cargo, pair, x, y) AS (
    SELECT ano, ds_cargo, 'assets_spending', total_vr_bem_candidato, total_vr_despesa_contratada FROM campaigns
    UNION ALL SELECT ano, ds_cargo, 'assets_votes', total_vr_bem_candidato, total_qt_votos_nominais FROM campaigns
    UNION ALL SELECT ano, ds_cargo, 'spending_votes', total_vr_despesa_contratada, total_qt_votos_nominais FROM campaigns
),
ranked AS (
    SELECT *,
           (rank() OVER (peers ORDER BY x) + count(*) OVER (peers ORDER BY x)) / 2 AS x_rank,
           (rank() OVER (peers ORDER BY y) + count(*) OVER (peers ORDER BY y)) / 2 AS y_rank
    FROM (SELECT *, x IS NOT NULL AND y IS NOT NULL AS complete FROM pairs)
    WINDOW peers AS (PARTITION BY ano, ds_cargo, pair, complete)
)
SELECT ano, ds_cargo, pair,
       count(*) FILTER (complete) AS n,
       nullif(corr(x, y), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(x_rank, y_rank) FILTER (complete), 'NaN'::DOUBLE) AS spearman
FROM ranked
GROUP BY ALL
