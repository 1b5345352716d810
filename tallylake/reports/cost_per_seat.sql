WITH stacked AS (
    SELECT ano, sg_uf, ds_cargo, true AS is_candidate, total_vr_despesa_contratada FROM campaigns
    UNION ALL BY NAME
    SELECT ano, sg_uf, ds_cargo, qt_vaga FROM seats
)
SELECT ano, sg_uf, ds_cargo,
       max(qt_vaga) FILTER (qt_vaga > 0) AS seats,
       count(is_candidate) AS candidates,
       coalesce(sum(total_vr_despesa_contratada), 0)::DECIMAL(25, 2) AS spending,
       candidates / seats AS candidates_per_seat,
       spending::DOUBLE / seats AS spending_per_seat
FROM stacked
WHERE sg_uf IS NOT NULL AND ds_cargo IS NOT NULL
GROUP BY ano, sg_uf, ds_cargo
