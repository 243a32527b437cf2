-- State income and region per line.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT r.order_item_id, r.user_state, s.income_bl, s.west
FROM raw r LEFT JOIN state_income s ON r.user_state = s.user_state
