-- Strategies on folds whose labels did not choose their thresholds.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
wide AS (
    SELECT s.*, l."return" AS y, CAST(l.item_price AS DECIMAL(18, 2)) AS v FROM cv_scores s JOIN raw l USING (order_item_id)
),
sr AS (
    SELECT * FROM (
        SELECT order_item_id, fold, 'lr' AS model, 0 AS place, lr_cal AS p, y, v FROM wide
        UNION ALL SELECT order_item_id, fold, 'rf', 1, rf_cal, y, v FROM wide
        UNION ALL SELECT order_item_id, fold, 'nn', 2, nn_cal, y, v FROM wide
        UNION ALL SELECT order_item_id, fold, 'xgb', 3, xgb_cal, y, v FROM wide
    ) WHERE p IS NOT NULL
),
thr AS (SELECT i / 100 AS threshold FROM range(0, 101) t(i)),
folds AS (SELECT DISTINCT fold FROM sr),
best AS (
    SELECT f.fold, model, threshold AS t,
           sum(CASE WHEN CAST(p > threshold AS INTEGER) = y THEN 0 WHEN p > threshold THEN -0.5 * v ELSE -(7.5 + 0.25 * v) END) AS cost
    FROM sr JOIN folds f ON sr.fold <> f.fold, thr
    GROUP BY f.fold, model, threshold
    QUALIFY row_number() OVER (PARTITION BY f.fold, model ORDER BY cost DESC, threshold) = 1
),
single AS (
    SELECT order_item_id, fold, model, place, cost, y, v, CAST(p > t AS INTEGER) AS d FROM sr JOIN best USING (fold, model)
),
decided AS (
    SELECT model AS strategy, d, y, v FROM single
    UNION ALL
    SELECT 'vote', CASE WHEN 2 * sum(d) > count(*) THEN 1 WHEN 2 * sum(d) < count(*) THEN 0
                        ELSE first(d ORDER BY cost DESC, place) END, any_value(y), any_value(v)
    FROM single GROUP BY order_item_id
    UNION ALL SELECT 'never', 0, y, v FROM wide
    UNION ALL SELECT 'always', 1, y, v FROM wide
),
total AS (
    SELECT strategy, count(*) FILTER (d = 1 AND y = 1) AS tp, count(*) FILTER (d = 1 AND y = 0) AS fp,
           count(*) FILTER (d = 0 AND y = 0) AS tn, count(*) FILTER (d = 0 AND y = 1) AS fn, count(*) AS n,
           CAST(sum(CASE WHEN d = y THEN 0 WHEN d = 1 THEN -0.5 * v ELSE -(7.5 + 0.25 * v) END) AS DOUBLE) AS cost,
           CAST(sum(CASE WHEN y = 1 THEN -(7.5 + 0.25 * v) ELSE 0 END) AS DOUBLE) AS never_cost
    FROM decided GROUP BY strategy
),
chance AS (
    SELECT *, (tp + tn) / n AS agreed, (tp + fp) / n * (tp + fn) / n + (tn + fn) / n * (tn + fp) / n AS expected FROM total
)
SELECT strategy, tp, fp, tn, fn,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       (agreed - expected) / nullif(1 - expected, 0) AS kappa,
       cost, 1 - cost / nullif(never_cost, 0) AS saving
FROM chance
