WITH funded AS (
    SELECT ano, sq_candidato, nm_candidato, sg_uf, ds_cargo, sg_partido, ds_genero,
           try_cast(coalesce(funds, 0) AS DECIMAL(25, 2)) AS public_funds,
           total_qt_votos_nominais AS votes
    FROM campaigns
    LEFT JOIN (
        SELECT ano, sq_candidato, sum(vr_receita) AS funds
        FROM receipts
        WHERE ds_fonte_receita IN ('FUNDO ESPECIAL', 'FUNDO PARTIDARIO') AND vr_receita > 0
        GROUP BY ALL
    ) USING (ano, sq_candidato)
    WHERE sq_candidato IS NOT NULL AND sg_uf IS NOT NULL AND ds_cargo IS NOT NULL AND total_qt_votos_nominais >= 0
)
SELECT *,
       public_funds::DOUBLE / greatest(votes, 1) AS funds_per_vote,
       (sum(public_funds) OVER rivals)::DOUBLE / nullif(sum(votes) OVER rivals, 0) AS rivals_funds_per_vote
FROM funded
WINDOW rivals AS (
    PARTITION BY ano, sg_uf, ds_cargo ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY rivals_funds_per_vote > 0 AND funds_per_vote > 10 * rivals_funds_per_vote
