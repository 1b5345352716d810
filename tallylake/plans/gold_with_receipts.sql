SELECT campaigns.*,
       try_cast(coalesce(raised, 0) AS DECIMAL(15, 2)) AS total_vr_receita,
       (total_vr_receita - total_vr_despesa_contratada)::DECIMAL(16, 2) AS balance
FROM campaigns
LEFT JOIN (SELECT ano, sq_candidato, sum(vr_receita) AS raised FROM receipts GROUP BY ALL) USING (ano, sq_candidato)
