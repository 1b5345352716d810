SELECT * REPLACE (vr_despesa_contratada::VARCHAR::DOUBLE AS vr_despesa_contratada)
FROM expenses
QUALIFY 20 * count(sq_candidato) OVER (PARTITION BY ano) >= 19 * count(*) OVER (PARTITION BY ano)
