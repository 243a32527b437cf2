-- Labelled customer totals attached to pending lines.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT p.order_item_id, p.user_id, coalesce(t.spend, 0.0) AS user_total_expen, coalesce(t.items, 0) AS user_total_items
FROM (SELECT DISTINCT ON (order_item_id) * FROM pending_lines) p
LEFT JOIN (SELECT user_id, sum(item_price) AS spend, count(*) AS items FROM raw GROUP BY user_id) t USING (user_id)
