-- Mean calibrated score with the fold best threshold.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
pa AS (
    SELECT c.order_item_id, c.fold, r."return" AS y, r.item_price AS v,
           CAST((coalesce(CAST(lr_cal AS DECIMAL(20, 10)), 0) + coalesce(CAST(rf_cal AS DECIMAL(20, 10)), 0)
                 + coalesce(CAST(nn_cal AS DECIMAL(20, 10)), 0) + coalesce(CAST(xgb_cal AS DECIMAL(20, 10)), 0))
                / (CAST(lr_cal IS NOT NULL AS INTEGER) + CAST(rf_cal IS NOT NULL AS INTEGER)
                   + CAST(nn_cal IS NOT NULL AS INTEGER) + CAST(xgb_cal IS NOT NULL AS INTEGER)) AS DOUBLE) AS p
    FROM cv_scores c JOIN raw r USING (order_item_id)
),
thr AS (SELECT i / 100 AS threshold FROM range(0, 101) t(i)),
curve AS (
    SELECT fold, threshold, sum(CASE WHEN d = y THEN 0 WHEN d = 1 THEN -0.5 * CAST(v AS DECIMAL(18, 2))
                                     ELSE -(7.5 + 0.25 * CAST(v AS DECIMAL(18, 2))) END) AS cost
    FROM (SELECT pa.*, thr.threshold, CAST(p > threshold AS INTEGER) AS d FROM pa, thr WHERE p IS NOT NULL)
    GROUP BY fold, threshold
),
best AS (
    SELECT fold, threshold FROM (
        SELECT *, row_number() OVER (PARTITION BY fold ORDER BY cost DESC, threshold ASC) AS rk FROM curve
    ) WHERE rk = 1
)
SELECT pa.order_item_id, pa.fold, pa.p AS p_avg, b.threshold, CAST(pa.p > b.threshold AS INTEGER) AS decision
FROM pa LEFT JOIN best b USING (fold)
