-- Youden-optimal cut-off per model on calibrated scores.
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
SELECT model, cutoff, specificity, sensitivity FROM (
    SELECT model, p AS cutoff, neg_lt / NN AS specificity, pos_ge / PP AS sensitivity,
           row_number() OVER (PARTITION BY model ORDER BY pos_ge * NN + neg_lt * PP DESC, p ASC) AS rk
    FROM (
        SELECT model, p,
               sum(pos) OVER (PARTITION BY model ORDER BY p DESC) AS pos_ge,
               sum(neg) OVER (PARTITION BY model) - sum(neg) OVER (PARTITION BY model ORDER BY p DESC) AS neg_lt,
               sum(pos) OVER (PARTITION BY model) AS PP, sum(neg) OVER (PARTITION BY model) AS NN
        FROM (SELECT model, p, CAST(sum(y) AS HUGEINT) AS pos, CAST(sum(1 - y) AS HUGEINT) AS neg FROM sr WHERE kind = 'cal' GROUP BY model, p)
    )
) WHERE rk = 1
