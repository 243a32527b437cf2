-- Lines of each customer's latest order date, copies counted once.
WITH lines AS (SELECT DISTINCT ON (order_item_id) *, upper(item_size) AS size FROM pending_lines),
latest AS (SELECT * FROM lines QUALIFY order_date = max(order_date) OVER (PARTITION BY user_id)),
choices AS (SELECT user_id, item_id FROM latest GROUP BY ALL HAVING count(DISTINCT size) > 1)
SELECT user_id, CAST(any_value(order_date) AS DATE) AS order_date, count(*) AS lines, sum(item_price) AS basket_value,
       (SELECT count(*) FROM choices c WHERE c.user_id = l.user_id) AS size_choices
FROM latest l GROUP BY user_id
