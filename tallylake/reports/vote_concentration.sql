WITH towns AS (
    SELECT ano, sq_candidato, cd_municipio, sum(qt_votos_nominais) AS received,
           sum(qt_votos_nominais) / sum(sum(qt_votos_nominais)) OVER (PARTITION BY ano, sq_candidato) AS share
    FROM votes
    WHERE nr_turno = 1 AND sq_candidato IS NOT NULL AND cd_municipio IS NOT NULL AND qt_votos_nominais > 0
    GROUP BY ano, sq_candidato, cd_municipio
)
SELECT ano, sq_candidato,
       try_cast(sum(received) AS BIGINT) AS votes,
       count(*) AS towns,
       first(cd_municipio ORDER BY received DESC, cd_municipio) AS stronghold,
       max(share) AS stronghold_share,
       sum(share * share) AS concentration
FROM towns
GROUP BY ALL
