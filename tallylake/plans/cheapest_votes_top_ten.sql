SELECT row_number() OVER (ORDER BY custo_por_voto_reais NULLS LAST, ano, sq_candidato NULLS LAST)::INTEGER AS position,
       ano, sq_candidato, nm_candidato, sg_uf, ds_cargo,
       total_qt_votos_nominais, total_vr_despesa_contratada, custo_por_voto_reais
FROM campaigns
QUALIFY position <= 10
