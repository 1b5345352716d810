WITH sourced AS (
    SELECT register.*, coalesce(vr_receita, 0) AS amount,
           CASE WHEN ds_fonte_receita IN ('FUNDO ESPECIAL', 'FUNDO PARTIDARIO') THEN amount ELSE 0 END AS public
    FROM receipts JOIN register USING (ano, sq_candidato)
)
SELECT ano, sg_partido,
       try_cast(sum(amount) AS DECIMAL(25, 2)) AS receipts,
       try_cast(sum(public) AS DECIMAL(25, 2)) AS public_funds,
       sum(public)::DOUBLE / nullif(sum(amount), 0) AS public_share,
       sum(if(ds_genero = 'FEMININO', public, 0))::DOUBLE / nullif(sum(public), 0) AS women_share,
       sum(if(ds_cor_raca IN ('PRETA', 'PARDA'), public, 0))::DOUBLE / nullif(sum(public), 0) AS black_share
FROM sourced
GROUP BY ALL
