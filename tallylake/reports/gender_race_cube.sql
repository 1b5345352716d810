WITH cells AS (
    SELECT ano,
           ['both', 'gender', 'race', 'all'][grouping(ds_genero, ds_cor_raca) + 1] AS level,
           ds_genero, ds_cor_raca,
           count(*) AS candidates,
           coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS spending,
           try_cast(coalesce(sum(total_qt_votos_nominais), 0) AS BIGINT) AS votes,
           median(total_vr_bem_candidato::DOUBLE) AS median_assets
    FROM campaigns
    GROUP BY ano, CUBE (ds_genero, ds_cor_raca)
)
SELECT cells.*,
       cells.candidates / whole.candidates AS candidate_share,
       cells.spending::DOUBLE / nullif(whole.spending, 0) AS spending_share,
       cells.spending::DOUBLE / nullif(cells.votes, 0) AS cost_per_vote
FROM cells JOIN cells AS whole ON whole.ano = cells.ano AND whole.level = 'all'
