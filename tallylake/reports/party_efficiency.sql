WITH parties AS (
    SELECT ano, ds_cargo, sg_partido,
           count(*) AS candidates,
           coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS spending,
           try_cast(coalesce(sum(total_qt_votos_nominais), 0) AS BIGINT) AS votes
    FROM campaigns
    GROUP BY ALL
),
shares AS (
    SELECT *,
           spending::DOUBLE / nullif(sum(spending) OVER office, 0) AS spending_share,
           votes / nullif(sum(votes) OVER office, 0) AS vote_share,
           spending::DOUBLE / nullif(votes, 0) AS cost_per_vote,
           dense_rank() OVER (ORDER BY ano) AS election
    FROM parties
    WINDOW office AS (PARTITION BY ano, ds_cargo)
)
SELECT present.* EXCLUDE (election), earlier.vote_share AS previous_vote_share
FROM shares AS present
LEFT JOIN shares AS earlier
    ON earlier.election = present.election - 1
    AND earlier.ds_cargo IS NOT DISTINCT FROM present.ds_cargo
    AND earlier.sg_partido IS NOT DISTINCT FROM present.sg_partido
