-- Price tier within the item category.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
vocab AS (SELECT size_token, min(category) AS category FROM size_lists GROUP BY size_token HAVING count(*) = 1),
labels AS (SELECT r.item_id, coalesce(v.category, 'unknown') AS lab FROM raw r LEFT JOIN vocab v ON upper(r.item_size) = v.size_token),
itemcat AS (
    SELECT item_id, CASE WHEN count(DISTINCT lab) > 2 THEN 'unknown' ELSE min(lab) END AS category
    FROM labels GROUP BY item_id
),
lc AS (SELECT r.*, upper(r.item_size) AS usize, c.category FROM raw r JOIN itemcat c USING (item_id))
SELECT order_item_id, category,
       CASE WHEN item_price >= q3 THEN 'luxus' WHEN item_price <= q1 THEN 'cheap' ELSE 'neutral' END AS tier
FROM lc JOIN (SELECT category, quantile_cont(item_price, 0.25) AS q1, quantile_cont(item_price, 0.75) AS q3
              FROM lc GROUP BY category) q USING (category)
