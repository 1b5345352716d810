WITH placed AS (
    SELECT *,
           (1 + 10 * (rank() OVER (office ORDER BY total_vr_despesa_contratada) - 1) // count(*) OVER office)::INTEGER AS decile
    FROM campaigns
    JOIN (SELECT ano, sq_candidato, bool_or(starts_with(ds_sit_tot_turno, 'ELEITO')) AS won FROM candidates GROUP BY ALL)
        USING (ano, sq_candidato)
    WHERE total_vr_despesa_contratada > 0
    WINDOW office AS (PARTITION BY ano, ds_cargo)
)
SELECT ano, ds_cargo, decile,
       count(*) AS candidates,
       min(total_vr_despesa_contratada) AS min_spending,
       max(total_vr_despesa_contratada) AS max_spending,
       sum(total_vr_despesa_contratada)::DECIMAL(25, 2) AS spending,
       try_cast(coalesce(sum(total_qt_votos_nominais), 0) AS BIGINT) AS votes,
       1000 * votes::DOUBLE / spending AS votes_per_thousand,
       count(*) FILTER (won) AS elected,
       elected / count(*) AS elected_share
FROM placed
GROUP BY ano, ds_cargo, decile
