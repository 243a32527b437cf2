-- Five-number summary, mean, nulls and whiskers per numeric column.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
clean AS (
    SELECT order_item_id,
           CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
           CASE WHEN delivery_date IN ('?', '1990-12-31') THEN NULL
                ELSE CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) END AS delivery_date,
           CASE WHEN delivery_date = '?' THEN 1 ELSE 0 END AS no_return,
           item_id, upper(item_size) AS item_size, item_color, brand_id, item_price, user_id, user_title,
           CASE WHEN user_dob = '?' THEN NULL ELSE CAST(try_strptime(user_dob, '%Y-%m-%d') AS DATE) END AS user_dob,
           CASE WHEN user_dob = '?' THEN 1 ELSE 0 END AS age_na,
           user_state,
           CAST(try_strptime(user_reg_date, '%Y-%m-%d') AS DATE) AS user_reg_date,
           "return"
    FROM raw
),
cl AS (
    SELECT order_item_id, order_date, delivery_date, no_return,
           CAST(delivery_date - order_date AS INTEGER) AS deliver_time,
           strftime(order_date, '%B') AS order_month, strftime(order_date, '%A') AS order_weekday,
           CAST(year(order_date) AS INTEGER) AS order_year,
           item_id, item_size, item_color, brand_id, item_price, user_id, user_title, user_dob, age_na,
           CASE WHEN year(order_date) - year(user_dob) >= 16 AND year(order_date) - year(user_dob) < 100
                THEN CAST(year(order_date) - year(user_dob) AS INTEGER) END AS age,
           user_state, user_reg_date,
           CAST(order_date - user_reg_date AS INTEGER) AS account_age_order,
           "return"
    FROM clean
),
long AS (
SELECT 'item_price' AS column_name, CAST(item_price AS DOUBLE) AS x FROM cl
UNION ALL
SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS x FROM cl
UNION ALL
SELECT 'deliver_time' AS column_name, CAST(deliver_time AS DOUBLE) AS x FROM cl
UNION ALL
SELECT 'account_age_order' AS column_name, CAST(account_age_order AS DOUBLE) AS x FROM cl
)
SELECT s.column_name, s.min, s.q1, s.median, s.mean, s.q3, s.max, s.nulls,
       (SELECT min(x) FROM long l WHERE l.column_name = s.column_name AND l.x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       (SELECT max(x) FROM long l WHERE l.column_name = s.column_name AND l.x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker
FROM (
    SELECT column_name, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max,
           count(*) FILTER (WHERE x IS NULL) AS nulls
    FROM long GROUP BY column_name
) s
