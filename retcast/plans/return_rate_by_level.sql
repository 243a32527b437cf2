-- Kept, returned, total and rate per level.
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
SELECT 'user_title' AS column_name, CAST(user_title AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'user_state' AS column_name, CAST(user_state AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'item_size' AS column_name, CAST(item_size AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'item_color' AS column_name, CAST(item_color AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'brand_id' AS column_name, CAST(brand_id AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'order_month' AS column_name, CAST(order_month AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'order_weekday' AS column_name, CAST(order_weekday AS VARCHAR) AS level, "return" AS y FROM cl
UNION ALL
SELECT 'no_return' AS column_name, CAST(no_return AS VARCHAR) AS level, "return" AS y FROM cl
)
SELECT column_name, level, sum(1 - y) AS kept, sum(y) AS returned, count(*) AS total,
       round_even(sum(y) / count(*), 3) AS rate
FROM long GROUP BY column_name, level
