-- The least-squares line of each rating, with its error taken from the residuals.
-- uses settled_orders
WITH orders AS (
    SELECT rate, total_sum::DOUBLE AS x, tip_sum::DOUBLE AS y
    FROM settled_orders
    WHERE total_sum > 0
),
lines AS (
    SELECT rate, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM orders
    GROUP BY rate
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT rate, count(*) AS orders_count, slope, intercept,
    sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM orders
LEFT JOIN lines USING (rate)
GROUP BY ALL
