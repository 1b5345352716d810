SELECT * REPLACE (vr_despesa_max_campanha::VARCHAR::DOUBLE AS vr_despesa_max_campanha)
FROM candidates
QUALIFY 20 * count(sq_candidato) OVER (PARTITION BY ano) >= 19 * count(*) OVER (PARTITION BY ano)
