SELECT ano, sq_candidato, nm_candidato, sg_uf, sg_partido, own_funds,
       total_vr_bem_candidato AS assets,
       try_cast(own_funds - total_vr_bem_candidato AS DECIMAL(25, 2)) AS excess
FROM campaigns
JOIN (
    SELECT ano, sq_candidato, try_cast(sum(vr_receita) AS DECIMAL(25, 2)) AS own_funds
    FROM receipts
    WHERE ds_origem_receita = 'RECURSOS PROPRIOS'
    GROUP BY ALL
) USING (ano, sq_candidato)
WHERE own_funds > 0 AND own_funds > total_vr_bem_candidato
