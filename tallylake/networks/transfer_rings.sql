WITH RECURSIVE transfers AS (
    SELECT r.ano, sq_candidato_doador AS giver, r.sq_candidato AS receiver, vr_receita
    FROM receipts AS r
    JOIN register USING (ano, sq_candidato)
    JOIN register AS g ON g.ano = r.ano AND g.sq_candidato = sq_candidato_doador
    WHERE vr_receita > 0 AND sq_candidato_doador <> r.sq_candidato
),
reached (ano, origin, target) AS (
    SELECT ano, giver, receiver FROM transfers
    UNION
    SELECT ano, origin, receiver FROM reached JOIN transfers USING (ano) WHERE giver = target
),
rings AS (
    SELECT ano, origin AS sq_candidato, min(target) AS ring, count(*) AS members, list(target) AS mates
    FROM (FROM reached INTERSECT SELECT ano, target, origin FROM reached)
    GROUP BY ALL
)
SELECT ano, sq_candidato, ring, members,
       try_cast(sum(vr_receita) AS DECIMAL(25, 2)) AS given,
       try_cast(sum(sum(vr_receita)) OVER (PARTITION BY ano, ring) AS DECIMAL(25, 2)) AS ring_amount
FROM rings JOIN transfers USING (ano)
WHERE giver = sq_candidato AND list_contains(mates, receiver)
GROUP BY ano, sq_candidato, ring, members
