-- List price and discount per line.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT order_item_id, list_price, list_price - item_price AS discount_abs,
       CASE WHEN list_price = 0 THEN 0.0 ELSE (list_price - item_price) / list_price END AS discount_pc,
       CAST(list_price - item_price > 0 AS INTEGER) AS is_discount
FROM (SELECT *, max(item_price) OVER (PARTITION BY item_id) AS list_price FROM raw)
