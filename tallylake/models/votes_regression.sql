WITH correlations AS (
    SELECT ano, ds_cargo, count(*) AS n,
           avg(s) AS mean_s, avg(a) AS mean_a, avg(v) AS mean_v,
           stddev_pop(s) AS sd_s, stddev_pop(a) AS sd_a, stddev_pop(v) AS sd_v,
           corr(s, v) AS sv, corr(a, v) AS av,
           CASE WHEN count(*) >= 10 AND min(s) < max(s) AND min(a) < max(a) AND min(v) < max(v)
                     AND corr(s, a) ** 2 <= 0.999999 THEN corr(s, a) END AS sa
    FROM (
        SELECT ano, ds_cargo,
               ln(total_vr_despesa_contratada) AS s, ln(1 + total_vr_bem_candidato) AS a, ln(total_qt_votos_nominais) AS v
        FROM campaigns
        WHERE ds_cargo IS NOT NULL AND total_vr_despesa_contratada > 0 AND total_qt_votos_nominais > 0
          AND total_vr_bem_candidato >= 0
    )
    GROUP BY ALL
),
standardized AS (
    SELECT *, (sv - av * sa) / (1 - sa * sa) AS beta_s, (av - sv * sa) / (1 - sa * sa) AS beta_a FROM correlations
)
SELECT ano, ds_cargo, n,
       mean_v - sd_v * (beta_s * mean_s / sd_s + beta_a * mean_a / sd_a) AS intercept,
       beta_s * sd_v / sd_s AS spending_elasticity,
       beta_a * sd_v / sd_a AS assets_elasticity,
       beta_s * sv + beta_a * av AS r_squared
FROM standardized
