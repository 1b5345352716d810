SELECT * REPLACE (
    CASE WHEN total_qt_votos_nominais < 1 THEN try_cast(total_vr_despesa_contratada AS DECIMAL(10, 2))
         ELSE custo_por_voto_reais END AS custo_por_voto_reais
)
FROM campaigns
