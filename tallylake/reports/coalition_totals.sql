SELECT ano, sg_uf, sq_coligacao,
       count(*) AS candidates,
       count(DISTINCT sg_partido) AS parties,
       coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS spending,
       try_cast(coalesce(sum(total_qt_votos_nominais), 0) AS BIGINT) AS votes,
       spending::DOUBLE / nullif(votes, 0) AS cost_per_vote
FROM campaigns
LEFT JOIN (SELECT ano, sg_uf, sg_partido, min(sq_coligacao) AS sq_coligacao FROM alliances GROUP BY ALL)
    USING (ano, sg_uf, sg_partido)
GROUP BY ano, sg_uf, sq_coligacao
