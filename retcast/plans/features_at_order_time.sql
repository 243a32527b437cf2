-- History of each line's customer and item as it was known on the order day.
WITH raw AS (
    SELECT DISTINCT ON (order_item_id) 'labelled' AS source, order_item_id, order_date, delivery_date, user_id, item_id,
           item_price, "return" FROM order_lines
    UNION ALL
    SELECT DISTINCT ON (order_item_id) 'pending', order_item_id, order_date, delivery_date, user_id, item_id,
           item_price, NULL FROM pending_lines
),
l AS (
    SELECT source, order_item_id, user_id, item_id, item_price, "return" AS y,
           CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS d,
           CASE WHEN delivery_date IN ('?', '1990-12-31') THEN NULL
                ELSE CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) END AS delivered
    FROM raw
),
customer AS (
    SELECT a.source, a.order_item_id, count(*) FILTER (WHERE b.d < a.d) AS user_lines,
           coalesce(sum(b.item_price) FILTER (WHERE b.d < a.d), 0) AS user_spend,
           count(*) FILTER (WHERE b.y IS NOT NULL AND b.d < a.d AND b.delivered < a.d) AS user_known,
           count(*) FILTER (WHERE b.y = 1 AND b.d < a.d AND b.delivered < a.d) AS user_returned
    FROM l a JOIN l b ON a.user_id = b.user_id GROUP BY ALL
),
item AS (
    SELECT a.source, a.order_item_id,
           count(*) FILTER (WHERE b.y IS NOT NULL AND b.d < a.d AND b.delivered < a.d) AS item_known,
           count(*) FILTER (WHERE b.y = 1 AND b.d < a.d AND b.delivered < a.d) AS item_returned,
           max(b.item_price) FILTER (WHERE b.d <= a.d) AS list_price
    FROM l a JOIN l b ON a.item_id = b.item_id GROUP BY ALL
)
SELECT source, order_item_id, coalesce(user_lines, 0) AS user_lines, coalesce(user_spend, 0) AS user_spend,
       coalesce(user_known, 0) AS user_known, coalesce(user_returned, 0) AS user_returned,
       coalesce(item_known, 0) AS item_known, coalesce(item_returned, 0) AS item_returned, list_price,
       CASE WHEN list_price = 0 THEN 0 ELSE (list_price - item_price) / list_price END AS discount_pc
FROM l LEFT JOIN customer USING (source, order_item_id) LEFT JOIN item USING (source, order_item_id)
