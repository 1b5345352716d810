SELECT CASE grouping(ano, sg_uf, ds_cargo) WHEN 0 THEN 'contest' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       ano, sg_uf, ds_cargo,
       count(*) AS candidates,
       coalesce(sum(total_vr_bem_candidato), 0)::DECIMAL(25, 2) AS assets,
       coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS spending,
       try_cast(coalesce(sum(total_qt_votos_nominais), 0) AS BIGINT) AS votes,
       spending::DOUBLE / nullif(votes, 0) AS pooled_cost,
       median(custo_por_voto_reais::DOUBLE) AS median_cost
FROM campaigns
GROUP BY ROLLUP (ano, sg_uf, ds_cargo)
