-- Decisions from each model mean best threshold.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
sr AS (
    SELECT * FROM (
    SELECT s.order_item_id, s.fold, 'lr' AS model, 'raw' AS kind, s.lr_raw AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'lr' AS model, 'cal' AS kind, s.lr_cal AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'rf' AS model, 'raw' AS kind, s.rf_raw AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'rf' AS model, 'cal' AS kind, s.rf_cal AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'nn' AS model, 'raw' AS kind, s.nn_raw AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'nn' AS model, 'cal' AS kind, s.nn_cal AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'xgb' AS model, 'raw' AS kind, s.xgb_raw AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    UNION ALL SELECT s.order_item_id, s.fold, 'xgb' AS model, 'cal' AS kind, s.xgb_cal AS p, l."return" AS y, l.item_price AS v FROM cv_scores s JOIN raw l USING (order_item_id)
    ) WHERE p IS NOT NULL
),
thr AS (SELECT i / 100 AS threshold FROM range(0, 101) t(i)),
curve AS (
    SELECT model, kind, fold, threshold, avg(CAST(d = y AS INTEGER)) AS accuracy, sum(CASE WHEN d = y THEN 0
            WHEN d = 1 THEN -0.5 * CAST(v AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(v AS DECIMAL(18, 2))) END) AS cost
    FROM (SELECT sr.*, thr.threshold, CAST(p > threshold AS INTEGER) AS d FROM sr, thr)
    GROUP BY model, kind, fold, threshold
),
best AS (
    SELECT model, kind, fold, threshold AS best_threshold, cost AS best_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY model, kind, fold ORDER BY cost DESC, threshold ASC) AS rk FROM curve
    ) WHERE rk = 1
),
mthr AS (
    SELECT model, avg(CAST(best_threshold AS DECIMAL(10, 2))) AS t, avg(best_cost) AS c FROM best WHERE kind = 'cal' GROUP BY model
)
SELECT a.order_item_id, a.model, CAST(m.t AS DOUBLE) AS threshold, CAST(CAST(a.p AS DECIMAL(20, 10)) > m.t AS INTEGER) AS decision
FROM (
    SELECT order_item_id, 'lr' AS model, lr_cal AS p FROM cv_scores
    UNION ALL SELECT order_item_id, 'rf' AS model, rf_cal AS p FROM cv_scores
    UNION ALL SELECT order_item_id, 'nn' AS model, nn_cal AS p FROM cv_scores
    UNION ALL SELECT order_item_id, 'xgb' AS model, xgb_cal AS p FROM cv_scores
) a JOIN mthr m USING (model) WHERE a.p IS NOT NULL
