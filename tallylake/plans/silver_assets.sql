SELECT * REPLACE (vr_bem_candidato::VARCHAR::DOUBLE AS vr_bem_candidato)
FROM assets
QUALIFY 20 * count(sq_candidato) OVER (PARTITION BY ano) >= 19 * count(*) OVER (PARTITION BY ano)
