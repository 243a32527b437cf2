-- Distinct sizes of the same item and category in the basket.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
vocab AS (SELECT size_token, min(category) AS category FROM size_lists GROUP BY size_token HAVING count(*) = 1),
labels AS (SELECT r.item_id, coalesce(v.category, 'unknown') AS lab FROM raw r LEFT JOIN vocab v ON upper(r.item_size) = v.size_token),
itemcat AS (
    SELECT item_id, CASE WHEN count(DISTINCT lab) > 2 THEN 'unknown' ELSE min(lab) END AS category
    FROM labels GROUP BY item_id
),
lc AS (SELECT r.*, upper(r.item_size) AS usize, c.category FROM raw r JOIN itemcat c USING (item_id))
SELECT l.order_item_id, a.n AS item_basket_size_diff, CAST(a.n > 1 AS INTEGER) AS item_size_diff_flag,
       b.n AS category_basket_size_diff, CAST(b.n > 1 AS INTEGER) AS category_size_diff_flag
FROM lc l
JOIN (SELECT user_id, order_date, item_id, count(DISTINCT coalesce(usize, '<null>')) AS n FROM lc GROUP BY ALL) a
  USING (user_id, order_date, item_id)
JOIN (SELECT user_id, order_date, category, count(DISTINCT coalesce(usize, '<null>')) AS n FROM lc GROUP BY ALL) b
  USING (user_id, order_date, category)
