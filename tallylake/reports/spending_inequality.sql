WITH ranked AS (
    SELECT ano, sg_uf, ds_cargo, total_vr_despesa_contratada AS x,
           row_number() OVER descending AS place,
           sum(total_vr_despesa_contratada) OVER descending AS so_far,
           count(*) OVER contest AS n,
           sum(total_vr_despesa_contratada) OVER contest AS total
    FROM campaigns
    WHERE total_vr_despesa_contratada >= 0
    WINDOW contest AS (PARTITION BY ano, sg_uf, ds_cargo),
           descending AS (PARTITION BY ano, sg_uf, ds_cargo ORDER BY total_vr_despesa_contratada DESC, sq_candidato)
)
SELECT ano, sg_uf, ds_cargo,
       n AS candidates,
       total::DECIMAL(25, 2) AS spending,
       sum(x * (n + 1 - 2 * place))::DOUBLE / n / nullif(total, 0) AS gini,
       (sum(x) FILTER (place <= ceil(n / 10)))::DOUBLE / nullif(total, 0) AS top_tenth_share,
       min(place) FILTER (total > 0 AND 2 * so_far >= total) AS half_count
FROM ranked
GROUP BY ano, sg_uf, ds_cargo, n, total
