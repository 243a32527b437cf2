-- Customer spend and line count per line.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT order_item_id, sum(item_price) OVER u AS user_total_expen, count(*) OVER u AS user_total_items
FROM raw WINDOW u AS (PARTITION BY user_id)
