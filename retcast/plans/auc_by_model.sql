-- AUC per model, kind and fold, and over all folds.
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
)
SELECT model, kind, fold, auc FROM (
    SELECT model, kind, fold, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
    FROM (
        SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, kind, fold ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM (SELECT model, kind, fold, p, sum(y) AS pos, sum(1 - y) AS neg FROM sr GROUP BY model, kind, fold, p)
    ) GROUP BY model, kind, fold)
UNION ALL
SELECT model, kind, -1, auc FROM (
    SELECT model, kind, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
    FROM (
        SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, kind ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM (SELECT model, kind, p, sum(y) AS pos, sum(1 - y) AS neg FROM sr GROUP BY model, kind, p)
    ) GROUP BY model, kind)
