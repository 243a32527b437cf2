-- Per fold gain of the vote over the mean model and never warning.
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
),
dec AS (
    SELECT c.order_item_id, c.fold,
       CASE WHEN c.lr_cal IS NOT NULL THEN CAST(CAST(c.lr_cal AS DECIMAL(20, 10)) > (SELECT t FROM mthr WHERE model = 'lr') AS INTEGER) END AS d_lr,
       CASE WHEN c.rf_cal IS NOT NULL THEN CAST(CAST(c.rf_cal AS DECIMAL(20, 10)) > (SELECT t FROM mthr WHERE model = 'rf') AS INTEGER) END AS d_rf,
       CASE WHEN c.nn_cal IS NOT NULL THEN CAST(CAST(c.nn_cal AS DECIMAL(20, 10)) > (SELECT t FROM mthr WHERE model = 'nn') AS INTEGER) END AS d_nn,
       CASE WHEN c.xgb_cal IS NOT NULL THEN CAST(CAST(c.xgb_cal AS DECIMAL(20, 10)) > (SELECT t FROM mthr WHERE model = 'xgb') AS INTEGER) END AS d_xgb
    FROM cv_scores c
),
vote AS (
    SELECT order_item_id, fold, d_lr, d_rf, d_nn, d_xgb,
           coalesce(d_lr, 0) + coalesce(d_rf, 0) + coalesce(d_nn, 0) + coalesce(d_xgb, 0) AS votes,
           CAST(d_lr IS NOT NULL AS INTEGER) + CAST(d_rf IS NOT NULL AS INTEGER)
             + CAST(d_nn IS NOT NULL AS INTEGER) + CAST(d_xgb IS NOT NULL AS INTEGER) AS voters,
           list_filter(list_transform((SELECT list(model ORDER BY c DESC, CASE model WHEN 'lr' THEN 0 WHEN 'rf' THEN 1 WHEN 'nn' THEN 2 ELSE 3 END) FROM mthr),
               lambda m: CASE m WHEN 'lr' THEN d_lr WHEN 'rf' THEN d_rf WHEN 'nn' THEN d_nn ELSE d_xgb END),
               lambda x: x IS NOT NULL)[1] AS tie
    FROM dec
),
mv AS (
    SELECT *, CASE WHEN votes * 2 > voters THEN 1 WHEN votes * 2 < voters THEN 0 ELSE tie END AS decision FROM vote
)
SELECT fold, CAST(ens AS DOUBLE) AS ensemble_cost, CAST(mean AS DOUBLE) AS mean_model_cost, CAST(never AS DOUBLE) AS never_cost,
       -round_even(CAST(ens - mean AS DOUBLE) / CAST(mean AS DOUBLE), 4) AS uplift_vs_mean,
       -round_even(CAST(ens - never AS DOUBLE) / CAST(never AS DOUBLE), 4) AS uplift_vs_never
FROM (
    SELECT mv.fold, sum(CASE WHEN mv.decision IS NULL THEN 0 WHEN mv.decision = r."return" THEN 0
            WHEN mv.decision = 1 THEN -0.5 * CAST(r.item_price AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(r.item_price AS DECIMAL(18, 2))) END) AS ens, (sum(CASE WHEN mv.d_lr IS NULL THEN 0 WHEN mv.d_lr = r."return" THEN 0
            WHEN mv.d_lr = 1 THEN -0.5 * CAST(r.item_price AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(r.item_price AS DECIMAL(18, 2))) END) + sum(CASE WHEN mv.d_rf IS NULL THEN 0 WHEN mv.d_rf = r."return" THEN 0
            WHEN mv.d_rf = 1 THEN -0.5 * CAST(r.item_price AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(r.item_price AS DECIMAL(18, 2))) END) + sum(CASE WHEN mv.d_nn IS NULL THEN 0 WHEN mv.d_nn = r."return" THEN 0
            WHEN mv.d_nn = 1 THEN -0.5 * CAST(r.item_price AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(r.item_price AS DECIMAL(18, 2))) END) + sum(CASE WHEN mv.d_xgb IS NULL THEN 0 WHEN mv.d_xgb = r."return" THEN 0
            WHEN mv.d_xgb = 1 THEN -0.5 * CAST(r.item_price AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(r.item_price AS DECIMAL(18, 2))) END)) / 4 AS mean, sum(CASE WHEN 0 IS NULL THEN 0 WHEN 0 = r."return" THEN 0
            WHEN 0 = 1 THEN -0.5 * CAST(r.item_price AS DECIMAL(18, 2))
            ELSE -(7.5 + 0.25 * CAST(r.item_price AS DECIMAL(18, 2))) END) AS never
    FROM mv JOIN raw r USING (order_item_id) GROUP BY mv.fold
)
