SELECT *,
       women / nullif(women + men, 0) AS women_share,
       [added FOR added IN range(women + men + 1)
              IF 10 * (least(women, men) + added) >= 3 * (women + men + added)][1] AS shortfall,
       CASE WHEN women + men > 0 THEN shortfall = 0 END AS compliant
FROM (
    SELECT ano, sg_uf, ds_cargo, sg_partido,
           count(*) AS candidates,
           count(*) FILTER (ds_genero = 'FEMININO') AS women,
           count(*) FILTER (ds_genero = 'MASCULINO') AS men,
           coalesce(sum(total_vr_despesa_contratada) FILTER (ds_genero = 'FEMININO'), 0)::DOUBLE
               / nullif(sum(total_vr_despesa_contratada), 0) AS women_spending_share
    FROM campaigns
    WHERE ds_cargo IN ('DEPUTADO FEDERAL', 'DEPUTADO ESTADUAL')
      AND sq_candidato IS NOT NULL AND sg_uf IS NOT NULL AND sg_partido IS NOT NULL
    GROUP BY ALL
)
