WITH domains (turn, dominio, key_column) AS (
    VALUES (1, 'candidatos', 'sq_candidato'), (2, 'bens_candidato', 'sq_candidato'),
           (3, 'votacao_nominal', 'sq_candidato'), (4, 'prestacao_contas', 'sq_candidato'),
           (5, 'receitas', 'sq_candidato'), (6, 'coligacoes', NULL), (7, 'vagas', NULL)
),
keys (turn, ano, sq_candidato) AS (
    SELECT 1, ano, sq_candidato FROM candidates
    UNION ALL SELECT 2, ano, sq_candidato FROM assets
    UNION ALL SELECT 3, ano, sq_candidato FROM votes
    UNION ALL SELECT 4, ano, sq_candidato FROM expenses
    UNION ALL SELECT 5, ano, sq_candidato FROM receipts
    UNION ALL SELECT 6, ano, NULL FROM alliances
    UNION ALL SELECT 7, ano, NULL FROM seats
),
checked AS (
    SELECT ano, turn, dominio, key_column,
           count(keys.turn) AS found,
           CASE WHEN key_column IS NOT NULL THEN found - count(sq_candidato) END AS missing,
           CASE WHEN found = 0 THEN 'failed_empty'
                WHEN 20 * missing > found THEN 'failed_null_keys'
                WHEN key_column IS NULL THEN 'written_without_key'
                ELSE 'written' END AS own_status
    FROM (SELECT ano, unnest(range(1, 8)) AS turn FROM (SELECT DISTINCT ano FROM keys))
    JOIN domains USING (turn)
    LEFT JOIN keys USING (ano, turn)
    GROUP BY ano, turn, dominio, key_column
),
ordered AS (
    SELECT *, turn <= coalesce(min(turn) FILTER (own_status LIKE 'failed%') OVER (PARTITION BY ano), 7) AS ran
    FROM checked
)
SELECT ano, dominio, key_column,
       CASE WHEN ran THEN found END AS row_count,
       CASE WHEN ran THEN missing END AS null_keys,
       null_keys / nullif(row_count, 0) AS null_rate,
       CASE WHEN ran THEN own_status ELSE 'cancelled' END AS status,
       CASE WHEN status LIKE 'written%' THEN found ELSE 0 END AS silver_rows
FROM ordered
