WITH running AS (
    SELECT ano, sq_candidato, spent_on, vr_despesa_contratada, allowed,
           sum(vr_despesa_contratada) OVER (PARTITION BY ano, sq_candidato ORDER BY spent_on NULLS LAST) AS so_far
    FROM dated_expenses
    JOIN (SELECT ano, sq_candidato, max(vr_despesa_max_campanha) AS allowed FROM candidates GROUP BY ALL)
        USING (ano, sq_candidato)
    WHERE allowed > 0
)
SELECT ano, sq_candidato,
       try_cast(allowed AS DECIMAL(25, 2)) AS spending_limit,
       try_cast(sum(vr_despesa_contratada) AS DECIMAL(25, 2)) AS spending,
       try_cast(sum(vr_despesa_contratada) - allowed AS DECIMAL(25, 2)) AS excess,
       min(spent_on) FILTER (so_far > allowed) AS crossed_on
FROM running
GROUP BY ano, sq_candidato, allowed
HAVING sum(vr_despesa_contratada) > allowed
