SELECT ano, sq_candidato, ds_tipo_bem_candidato,
       count(*) AS entries,
       try_cast(sum(vr_bem_candidato) AS DECIMAL(25, 2)) AS amount,
       sum(vr_bem_candidato)::DOUBLE / sum(sum(vr_bem_candidato)) OVER candidate AS share,
       row_number() OVER (candidate ORDER BY sum(vr_bem_candidato) DESC, ds_tipo_bem_candidato NULLS LAST) = 1 AS is_main
FROM assets
WHERE sq_candidato IS NOT NULL AND vr_bem_candidato > 0
GROUP BY ano, sq_candidato, ds_tipo_bem_candidato
WINDOW candidate AS (PARTITION BY ano, sq_candidato)
