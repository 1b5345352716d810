SELECT * REPLACE (vr_receita::VARCHAR::DOUBLE AS vr_receita)
FROM receipts
QUALIFY 20 * count(sq_candidato) OVER (PARTITION BY ano) >= 19 * count(*) OVER (PARTITION BY ano)
