-- Costs per model, kind, fold and equal-frequency price bin at each fold's best threshold.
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
n AS (SELECT count(*) AS total, CAST(round_even(count(*) / 23.0, 0) AS BIGINT) AS step FROM raw),
vals AS (
    SELECT item_price AS v, sum(count(*)) OVER (ORDER BY item_price) AS cum FROM raw GROUP BY item_price
),
tg AS (
    SELECT t FROM (SELECT unnest(range(step, total + 1, step)) AS t FROM n)
    UNION
    SELECT total FROM n WHERE (SELECT count(*) FROM (SELECT unnest(range(step, total + 1, step)) FROM n)) < 23
),
e1 AS (SELECT DISTINCT (SELECT max(v) FROM vals WHERE cum <= t) AS edge FROM tg),
e2 AS (
    SELECT edge FROM e1 WHERE edge IS NOT NULL AND edge > 0
    UNION SELECT max(v) FROM vals HAVING max(v) > coalesce((SELECT max(edge) FROM e1), -1) AND max(v) > 0
),
bins AS (
    SELECT 0 AS bin_no, 0.0 AS lo, 0.0 AS hi
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY edge) AS INTEGER), coalesce(lag(edge) OVER (ORDER BY edge), 0.0), edge FROM e2
),
lined AS (
    SELECT sr.*, CAST(b.best_threshold AS DECIMAL(10, 2)) AS t,
           CAST(sr.p AS DECIMAL(20, 10)) > CAST(b.best_threshold AS DECIMAL(10, 2)) AS warn,
           CAST(CASE WHEN v = 0 THEN 0
                     ELSE coalesce((SELECT min(bin_no) FROM bins WHERE bin_no > 0 AND v <= hi),
                                   (SELECT max(bin_no) FROM bins)) END AS INTEGER) AS bin_no
    FROM sr JOIN best b USING (model, kind, fold)
),
costed AS (
    SELECT *,
           CASE WHEN CAST(warn AS INTEGER) = y THEN 0 WHEN warn THEN -0.5 * CAST(v AS DECIMAL(18, 2))
                ELSE -(7.5 + 0.25 * CAST(v AS DECIMAL(18, 2))) END AS c_model,
           CASE WHEN y = 0 THEN 0 ELSE -(7.5 + 0.25 * CAST(v AS DECIMAL(18, 2))) END AS c_never,
           CASE WHEN y = 1 THEN 0 ELSE -0.5 * CAST(v AS DECIMAL(18, 2)) END AS c_always
    FROM lined
)
SELECT model, kind, fold, bin_no, CAST(min(t) AS DOUBLE) AS threshold, count(*) AS lines, sum(y) AS returns,
       CAST(sum(CAST(v AS DECIMAL(18, 2))) / count(*) AS DOUBLE) AS mean_price,
       count(*) FILTER (WHERE warn AND y = 0) AS fp, count(*) FILTER (WHERE NOT warn AND y = 1) AS fn,
       CAST(sum(c_model) AS DOUBLE) AS cost, CAST(sum(c_never) AS DOUBLE) AS never_cost,
       CAST(sum(c_always) AS DOUBLE) AS always_cost,
       CAST(sum(c_model) - greatest(sum(c_never), sum(c_always)) AS DOUBLE) AS gap
FROM costed GROUP BY model, kind, fold, bin_no
