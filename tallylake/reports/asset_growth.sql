WITH distinguishable AS (
    SELECT ano, sq_candidato, sg_partido, total_vr_bem_candidato AS wealth, lower(nm_candidato) AS name, born
    FROM campaigns
    JOIN (SELECT ano, sq_candidato, min(born) AS born FROM dated_candidates GROUP BY ALL) USING (ano, sq_candidato)
    WHERE nm_candidato <> '' AND born IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ano, lower(nm_candidato), born) = 1
)
SELECT present.ano, present.sq_candidato,
       earlier.ano AS previous_ano,
       earlier.sq_candidato AS previous_sq_candidato,
       present.wealth AS assets,
       earlier.wealth AS previous_assets,
       CASE WHEN earlier.wealth > 0 THEN (present.wealth - earlier.wealth)::DOUBLE / earlier.wealth END AS growth,
       present.sg_partido <> earlier.sg_partido AS changed_party
FROM distinguishable AS present
ASOF JOIN distinguishable AS earlier
    ON present.name = earlier.name AND present.born = earlier.born AND present.ano > earlier.ano
