-- Null count and share per cleaned column.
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
)
SELECT 'order_item_id' AS column_name, count(*) FILTER (WHERE "order_item_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "order_item_id" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE "order_date" IS NULL) AS null_count,
       count(*) FILTER (WHERE "order_date" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'delivery_date' AS column_name, count(*) FILTER (WHERE "delivery_date" IS NULL) AS null_count,
       count(*) FILTER (WHERE "delivery_date" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'no_return' AS column_name, count(*) FILTER (WHERE "no_return" IS NULL) AS null_count,
       count(*) FILTER (WHERE "no_return" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'deliver_time' AS column_name, count(*) FILTER (WHERE "deliver_time" IS NULL) AS null_count,
       count(*) FILTER (WHERE "deliver_time" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'order_month' AS column_name, count(*) FILTER (WHERE "order_month" IS NULL) AS null_count,
       count(*) FILTER (WHERE "order_month" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'order_weekday' AS column_name, count(*) FILTER (WHERE "order_weekday" IS NULL) AS null_count,
       count(*) FILTER (WHERE "order_weekday" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'order_year' AS column_name, count(*) FILTER (WHERE "order_year" IS NULL) AS null_count,
       count(*) FILTER (WHERE "order_year" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'item_id' AS column_name, count(*) FILTER (WHERE "item_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "item_id" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'item_size' AS column_name, count(*) FILTER (WHERE "item_size" IS NULL) AS null_count,
       count(*) FILTER (WHERE "item_size" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'item_color' AS column_name, count(*) FILTER (WHERE "item_color" IS NULL) AS null_count,
       count(*) FILTER (WHERE "item_color" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'brand_id' AS column_name, count(*) FILTER (WHERE "brand_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "brand_id" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'item_price' AS column_name, count(*) FILTER (WHERE "item_price" IS NULL) AS null_count,
       count(*) FILTER (WHERE "item_price" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "user_id" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'user_title' AS column_name, count(*) FILTER (WHERE "user_title" IS NULL) AS null_count,
       count(*) FILTER (WHERE "user_title" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'user_dob' AS column_name, count(*) FILTER (WHERE "user_dob" IS NULL) AS null_count,
       count(*) FILTER (WHERE "user_dob" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'age_na' AS column_name, count(*) FILTER (WHERE "age_na" IS NULL) AS null_count,
       count(*) FILTER (WHERE "age_na" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE "age" IS NULL) AS null_count,
       count(*) FILTER (WHERE "age" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'user_state' AS column_name, count(*) FILTER (WHERE "user_state" IS NULL) AS null_count,
       count(*) FILTER (WHERE "user_state" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'user_reg_date' AS column_name, count(*) FILTER (WHERE "user_reg_date" IS NULL) AS null_count,
       count(*) FILTER (WHERE "user_reg_date" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'account_age_order' AS column_name, count(*) FILTER (WHERE "account_age_order" IS NULL) AS null_count,
       count(*) FILTER (WHERE "account_age_order" IS NULL) / count(*) AS null_share FROM cl
UNION ALL
SELECT 'return' AS column_name, count(*) FILTER (WHERE "return" IS NULL) AS null_count,
       count(*) FILTER (WHERE "return" IS NULL) / count(*) AS null_share FROM cl
