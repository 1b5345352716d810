WITH races AS (
    SELECT ano, nr_turno, ds_cargo, cd_municipio,
           list(sq_candidato ORDER BY received DESC, sq_candidato) AS ranking,
           list(received ORDER BY received DESC) AS results,
           try_cast(sum(received) AS BIGINT) AS total_votes
    FROM (
        SELECT ano, nr_turno, ds_cargo, cd_municipio, sq_candidato, sum(qt_votos_nominais) AS received
        FROM votes
        WHERE COLUMNS(['sq_candidato', 'nr_turno', 'ds_cargo', 'cd_municipio']) IS NOT NULL AND qt_votos_nominais > 0
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT ano, nr_turno, ds_cargo, cd_municipio,
       ranking[1] AS winner,
       try_cast(results[1] AS BIGINT) AS winner_votes,
       ranking[2] AS runner_up,
       try_cast(coalesce(results[2], 0) AS BIGINT) AS runner_up_votes,
       total_votes,
       (winner_votes - runner_up_votes) / total_votes AS margin
FROM races
