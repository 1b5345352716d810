SELECT ano, sq_candidato, dt_receita,
       count(*) AS receipts,
       try_cast(sum(vr_receita) AS DECIMAL(25, 2)) AS amount,
       try_cast(sum(sum(vr_receita)) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS DECIMAL(25, 2)) AS week_amount,
       try_cast(sum(sum(vr_receita)) OVER by_day AS DECIMAL(25, 2)) AS running_amount
FROM receipts
WHERE sq_candidato IS NOT NULL AND dt_receita IS NOT NULL AND vr_receita IS NOT NULL
GROUP BY ano, sq_candidato, dt_receita
WINDOW by_day AS (PARTITION BY ano, sq_candidato ORDER BY dt_receita)
