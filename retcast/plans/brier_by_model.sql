-- Brier score per model, kind and fold.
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
SELECT model, kind, fold, avg((y - p) * (y - p)) AS brier FROM sr GROUP BY ALL
