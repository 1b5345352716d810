WITH RECURSIVE incoming AS (
    SELECT ano, sq_candidato, sq_candidato_doador AS giver, vr_receita, ds_origem_receita IS NOT DISTINCT FROM 'PARTIDO' AS direct
    FROM receipts SEMI JOIN register USING (ano, sq_candidato)
    WHERE vr_receita > 0
),
nodes AS (
    SELECT ano, sq_candidato, sum(vr_receita) AS income, sum(if(direct, vr_receita, 0))::DOUBLE / sum(vr_receita) AS direct_share
    FROM incoming
    GROUP BY ALL
),
transfers AS (
    SELECT ano, giver, sq_candidato AS receiver, vr_receita FROM incoming WHERE NOT direct AND giver <> sq_candidato
),
shares AS (
    SELECT *, 0 AS step, direct_share AS share FROM nodes
    UNION ALL
    SELECT ano, sq_candidato, income, direct_share, step + 1, direct_share + coalesce(passed, 0) / income
    FROM shares
    LEFT JOIN (
        SELECT ano, receiver AS sq_candidato, sum(vr_receita * share) AS passed
        FROM shares JOIN transfers USING (ano)
        WHERE giver = shares.sq_candidato
        GROUP BY ano, receiver
    ) USING (ano, sq_candidato)
    WHERE step < 10
),
reached (ano, sq_candidato, hops) USING KEY (ano, sq_candidato) AS (
    SELECT ano, sq_candidato, 0 FROM nodes WHERE direct_share > 0
    UNION ALL
    SELECT DISTINCT t.ano, receiver, hops + 1
    FROM reached
    JOIN transfers AS t ON t.ano = reached.ano AND giver = reached.sq_candidato
    ANTI JOIN recurring.reached AS known ON known.ano = t.ano AND known.sq_candidato = receiver
)
SELECT ano, sq_candidato, try_cast(income AS DECIMAL(25, 2)) AS income, direct_share, share AS traced_share, hops
FROM shares LEFT JOIN reached USING (ano, sq_candidato)
WHERE step = 10
