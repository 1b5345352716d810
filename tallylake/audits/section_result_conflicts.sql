SELECT ano, sq_candidato, nr_turno, cd_municipio, nr_zona, nr_secao,
       count(*) AS reports,
       min(qt_votos_nominais) AS least_votes,
       max(qt_votos_nominais) AS most_votes,
       try_cast(sum(qt_votos_nominais) AS BIGINT) - most_votes AS surplus_votes,
       count(*) FILTER (qt_votos_nominais_validos > qt_votos_nominais) AS impossible_reports
FROM votes
WHERE COLUMNS(['sq_candidato', 'nr_turno', 'cd_municipio', 'nr_zona', 'nr_secao', 'qt_votos_nominais']) IS NOT NULL
GROUP BY ano, sq_candidato, nr_turno, cd_municipio, nr_zona, nr_secao
HAVING count(DISTINCT qt_votos_nominais) > 1 OR impossible_reports > 0
