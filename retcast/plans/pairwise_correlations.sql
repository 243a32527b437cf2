-- Pearson r of every pair on pairwise-complete lines.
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
SELECT 'account_age_order' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("account_age_order" AS DOUBLE)) > 0 AND stddev_pop(CAST("age" AS DOUBLE)) > 0
            THEN corr(CAST("account_age_order" AS DOUBLE), CAST("age" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "account_age_order" IS NOT NULL AND "age" IS NOT NULL
UNION ALL
SELECT 'account_age_order' AS col_a, 'deliver_time' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("account_age_order" AS DOUBLE)) > 0 AND stddev_pop(CAST("deliver_time" AS DOUBLE)) > 0
            THEN corr(CAST("account_age_order" AS DOUBLE), CAST("deliver_time" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "account_age_order" IS NOT NULL AND "deliver_time" IS NOT NULL
UNION ALL
SELECT 'account_age_order' AS col_a, 'item_price' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("account_age_order" AS DOUBLE)) > 0 AND stddev_pop(CAST("item_price" AS DOUBLE)) > 0
            THEN corr(CAST("account_age_order" AS DOUBLE), CAST("item_price" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "account_age_order" IS NOT NULL AND "item_price" IS NOT NULL
UNION ALL
SELECT 'account_age_order' AS col_a, 'return' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("account_age_order" AS DOUBLE)) > 0 AND stddev_pop(CAST("return" AS DOUBLE)) > 0
            THEN corr(CAST("account_age_order" AS DOUBLE), CAST("return" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "account_age_order" IS NOT NULL AND "return" IS NOT NULL
UNION ALL
SELECT 'age' AS col_a, 'deliver_time' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("age" AS DOUBLE)) > 0 AND stddev_pop(CAST("deliver_time" AS DOUBLE)) > 0
            THEN corr(CAST("age" AS DOUBLE), CAST("deliver_time" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "age" IS NOT NULL AND "deliver_time" IS NOT NULL
UNION ALL
SELECT 'age' AS col_a, 'item_price' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("age" AS DOUBLE)) > 0 AND stddev_pop(CAST("item_price" AS DOUBLE)) > 0
            THEN corr(CAST("age" AS DOUBLE), CAST("item_price" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "age" IS NOT NULL AND "item_price" IS NOT NULL
UNION ALL
SELECT 'age' AS col_a, 'return' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("age" AS DOUBLE)) > 0 AND stddev_pop(CAST("return" AS DOUBLE)) > 0
            THEN corr(CAST("age" AS DOUBLE), CAST("return" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "age" IS NOT NULL AND "return" IS NOT NULL
UNION ALL
SELECT 'deliver_time' AS col_a, 'item_price' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("deliver_time" AS DOUBLE)) > 0 AND stddev_pop(CAST("item_price" AS DOUBLE)) > 0
            THEN corr(CAST("deliver_time" AS DOUBLE), CAST("item_price" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "deliver_time" IS NOT NULL AND "item_price" IS NOT NULL
UNION ALL
SELECT 'deliver_time' AS col_a, 'return' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("deliver_time" AS DOUBLE)) > 0 AND stddev_pop(CAST("return" AS DOUBLE)) > 0
            THEN corr(CAST("deliver_time" AS DOUBLE), CAST("return" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "deliver_time" IS NOT NULL AND "return" IS NOT NULL
UNION ALL
SELECT 'item_price' AS col_a, 'return' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST("item_price" AS DOUBLE)) > 0 AND stddev_pop(CAST("return" AS DOUBLE)) > 0
            THEN corr(CAST("item_price" AS DOUBLE), CAST("return" AS DOUBLE)) END AS r,
       count(*) AS pairs
FROM cl WHERE "item_price" IS NOT NULL AND "return" IS NOT NULL
