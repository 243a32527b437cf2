-- Customer baskets, lines and return rate before each line's order day.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
cl AS (
    SELECT order_item_id, user_id, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date, "return"
    FROM raw
),
days AS (
    SELECT user_id, order_date, count(*) AS n, sum("return") AS r FROM cl
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id, order_date
),
hist AS (
    SELECT user_id, order_date,
           count(*) OVER w AS prior_baskets,
           coalesce(sum(n) OVER w, 0) AS prior_lines,
           coalesce(sum(r) OVER w, 0) AS prior_returns
    FROM days
    WINDOW w AS (PARTITION BY user_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_item_id, prior_baskets, prior_lines, prior_returns,
       CASE WHEN prior_lines > 0 THEN CAST(prior_returns AS DOUBLE) / prior_lines END AS prior_return_rate
FROM cl LEFT JOIN hist USING (user_id, order_date)
