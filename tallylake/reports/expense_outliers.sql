WITH quartiles AS (
    SELECT ano, sg_uf, ds_origem_despesa,
           count(*) AS n,
           list(vr_despesa_contratada ORDER BY vr_despesa_contratada)[(count(*) + 3) // 4] AS low,
           list(vr_despesa_contratada ORDER BY vr_despesa_contratada)[(3 * count(*) + 3) // 4] AS high
    FROM expenses
    WHERE vr_despesa_contratada > 0
    GROUP BY ano, sg_uf, ds_origem_despesa
)
SELECT e.ano, e.sg_uf, e.ds_origem_despesa, sq_despesa, sq_candidato,
       try_cast(vr_despesa_contratada AS DECIMAL(25, 2)) AS amount,
       try_cast(low AS DECIMAL(25, 2)) AS q1,
       try_cast(high AS DECIMAL(25, 2)) AS q3,
       n AS group_rows
FROM expenses AS e
JOIN quartiles AS q
    ON e.ano = q.ano AND e.sg_uf IS NOT DISTINCT FROM q.sg_uf AND e.ds_origem_despesa IS NOT DISTINCT FROM q.ds_origem_despesa
WHERE vr_despesa_contratada > high + 3 * (high - low)
