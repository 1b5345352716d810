SELECT *
FROM votes
QUALIFY 20 * count(sq_candidato) OVER (PARTITION BY ano) >= 19 * count(*) OVER (PARTITION BY ano)
