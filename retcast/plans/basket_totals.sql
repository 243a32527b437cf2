-- Basket value, size and flag per line.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT order_item_id, sum(item_price) OVER b AS basket_value, count(*) OVER b AS basket_size,
       CAST(count(*) OVER b > 1 AS INTEGER) AS basket_big
FROM raw WINDOW b AS (PARTITION BY user_id, order_date)
