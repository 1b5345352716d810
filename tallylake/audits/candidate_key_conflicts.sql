SELECT ano, sq_candidato,
       count(*) AS row_count,
       count(DISTINCT [nm_candidato, sg_uf, sg_partido, ds_cargo, ds_cor_raca, ds_genero]) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [nm_candidato]) > 1 THEN 'nm_candidato' END,
           CASE WHEN count(DISTINCT [sg_uf]) > 1 THEN 'sg_uf' END,
           CASE WHEN count(DISTINCT [sg_partido]) > 1 THEN 'sg_partido' END,
           CASE WHEN count(DISTINCT [ds_cargo]) > 1 THEN 'ds_cargo' END,
           CASE WHEN count(DISTINCT [ds_cor_raca]) > 1 THEN 'ds_cor_raca' END,
           CASE WHEN count(DISTINCT [ds_genero]) > 1 THEN 'ds_genero' END
       ) AS conflicting
FROM candidates
WHERE sq_candidato IS NOT NULL
GROUP BY ano, sq_candidato
HAVING count(*) > 1
