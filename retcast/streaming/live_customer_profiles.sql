-- Customer spend and line count over distinct labelled lines.
SELECT user_id, sum(item_price) AS user_total_expen, count(*) AS user_total_items
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
GROUP BY user_id
