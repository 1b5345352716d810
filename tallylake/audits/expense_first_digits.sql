WITH tested AS (
    SELECT ano, sg_partido, left(vr_despesa_contratada::VARCHAR, 1)::INTEGER AS first_digit,
           unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS digit
    FROM expenses
    WHERE vr_despesa_contratada >= 10
)
SELECT ano, sg_partido, digit,
       count(*) FILTER (first_digit = digit) AS expenses,
       count(*) FILTER (first_digit = digit) / count(*) AS share,
       log10(1 + 1 / digit) AS expected_share,
       avg(abs(share - expected_share)) OVER (PARTITION BY ano, sg_partido) AS mean_deviation
FROM tested
GROUP BY ano, sg_partido, digit
