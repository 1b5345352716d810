SELECT ano, sg_uf, ds_cargo,
       count(*) AS candidates,
       coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS spending,
       try_cast(coalesce(sum(total_qt_votos_nominais), 0) AS BIGINT) AS votes
FROM campaigns
GROUP BY ALL
