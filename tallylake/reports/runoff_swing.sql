WITH results AS (
    SELECT ano, sq_candidato, sg_uf, ds_cargo,
           try_cast(sum(if(nr_turno = 1, qt_votos_nominais, 0)) AS BIGINT) AS votes_1,
           try_cast(sum(if(nr_turno = 2, qt_votos_nominais, 0)) AS BIGINT) AS votes_2,
           max(nr_turno) AS last_turn
    FROM votes
    WHERE nr_turno IN (1, 2) AND COLUMNS(['sq_candidato', 'sg_uf', 'ds_cargo']) IS NOT NULL AND qt_votos_nominais >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE (last_turn),
       votes_1 / nullif(sum(votes_1) OVER contest, 0) AS share_1,
       votes_2 / nullif(sum(votes_2) OVER contest, 0) AS share_2,
       share_2 - share_1 AS swing
FROM results
WINDOW contest AS (PARTITION BY ano, sg_uf, ds_cargo)
QUALIFY max(last_turn) OVER (PARTITION BY ano, sq_candidato) = 2
