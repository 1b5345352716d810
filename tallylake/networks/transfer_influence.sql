WITH RECURSIVE transfers AS (
    SELECT r.ano, sq_candidato_doador AS giver, r.sq_candidato AS receiver, vr_receita,
           vr_receita::DOUBLE / sum(vr_receita) OVER (PARTITION BY r.ano, r.sq_candidato) AS part
    FROM receipts AS r
    JOIN register USING (ano, sq_candidato)
    JOIN register AS g ON g.ano = r.ano AND g.sq_candidato = sq_candidato_doador
    WHERE vr_receita > 0 AND sq_candidato_doador <> r.sq_candidato
),
nodes AS (
    SELECT ano, sq_candidato, sum(given) AS given, sum(received) AS received, count(*) OVER (PARTITION BY ano) AS n
    FROM (
        SELECT ano, giver AS sq_candidato, vr_receita AS given, 0 AS received FROM transfers
        UNION ALL SELECT ano, receiver, 0, vr_receita FROM transfers
    )
    GROUP BY ano, sq_candidato
),
scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT ano, sq_candidato, given, received, n, step + 1,
           0.15::DOUBLE / n + 0.85 * (coalesce(passed, 0) + sum(if(received = 0, score, 0)) OVER (PARTITION BY ano) / n)
    FROM scores
    LEFT JOIN (
        SELECT ano, giver AS sq_candidato, sum(part * score) AS passed
        FROM scores JOIN transfers USING (ano)
        WHERE receiver = scores.sq_candidato
        GROUP BY ano, giver
    ) USING (ano, sq_candidato)
    WHERE step < 20
)
SELECT ano, sq_candidato, score AS influence,
       try_cast(given AS DECIMAL(25, 2)) AS given, try_cast(received AS DECIMAL(25, 2)) AS received
FROM scores
WHERE step = 20
