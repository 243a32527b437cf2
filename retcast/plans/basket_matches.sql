-- Basket lines sharing attributes with each line.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
vocab AS (SELECT size_token, min(category) AS category FROM size_lists GROUP BY size_token HAVING count(*) = 1),
labels AS (SELECT r.item_id, coalesce(v.category, 'unknown') AS lab FROM raw r LEFT JOIN vocab v ON upper(r.item_size) = v.size_token),
itemcat AS (
    SELECT item_id, CASE WHEN count(DISTINCT lab) > 2 THEN 'unknown' ELSE min(lab) END AS category
    FROM labels GROUP BY item_id
),
lc AS (SELECT r.*, upper(r.item_size) AS usize, c.category FROM raw r JOIN itemcat c USING (item_id))
SELECT order_item_id,
       count(*) OVER (PARTITION BY user_id, order_date, item_id) AS order_same_item,
       count(*) OVER (PARTITION BY user_id, order_date, item_id, usize) AS item_basket_size_same,
       count(*) OVER (PARTITION BY user_id, order_date, category) AS item_basket_same_category,
       count(*) OVER (PARTITION BY user_id, order_date, item_color, usize) AS color_size_same,
       count(*) OVER (PARTITION BY user_id, order_date, item_color, brand_id) AS color_brand_same,
       count(*) OVER (PARTITION BY user_id, order_date, brand_id, usize) AS brand_size_same,
       CAST(count(*) OVER (PARTITION BY user_id, order_date, item_id) > 1 AS INTEGER) AS same_item_flag,
       CAST(count(*) OVER (PARTITION BY user_id, order_date, category) > 1 AS INTEGER) AS same_category_flag
FROM lc
