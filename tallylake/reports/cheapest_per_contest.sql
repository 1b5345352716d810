SELECT ano, sq_candidato, sg_uf, ds_cargo, nm_candidato, sg_partido, custo_por_voto_reais,
       (rank() OVER (contest ORDER BY custo_por_voto_reais))::INTEGER AS cost_rank,
       count(*) OVER contest AS eligible,
       (sum(total_vr_despesa_contratada) OVER contest)::DOUBLE / sum(total_qt_votos_nominais) OVER contest AS contest_cost
FROM campaigns
WHERE total_vr_despesa_contratada > 0 AND total_qt_votos_nominais > 0
  AND custo_por_voto_reais IS NOT NULL AND sg_uf IS NOT NULL AND ds_cargo IS NOT NULL
WINDOW contest AS (PARTITION BY ano, sg_uf, ds_cargo)
QUALIFY cost_rank <= 3
