-- Return counts and rate per distinct price.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT item_price AS value, sum(1 - "return") AS kept, sum("return") AS returned, count(*) AS total,
       sum("return") / count(*) AS rate
FROM raw WHERE item_price IS NOT NULL GROUP BY item_price ORDER BY value
