-- Error costs relative to the price.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT order_item_id, CASE WHEN item_price <> 0 THEN 0.5 END AS fp_ratio,
       CASE WHEN item_price <> 0 THEN (7.5 + 0.25 * item_price) / item_price END AS fn_ratio
FROM raw
