-- Information value per feature from zero-adjusted WOE.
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
    SELECT 'user_id' AS feature, CAST(user_id AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'item_id' AS feature, CAST(item_id AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'item_size' AS feature, CAST(item_size AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'brand_id' AS feature, CAST(brand_id AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'user_title' AS feature, CAST(user_title AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'user_state' AS feature, CAST(user_state AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'item_color' AS feature, CAST(item_color AS VARCHAR) AS level, "return" AS y FROM cl
    UNION ALL SELECT 'order_month' AS feature, CAST(order_month AS VARCHAR) AS level, "return" AS y FROM cl
),
tot AS (SELECT CAST(sum("return") AS DOUBLE) AS tr, CAST(sum(1 - "return") AS DOUBLE) AS tk FROM cl)
SELECT feature, count(*) AS levels, sum(term) AS iv, CAST(sum(term) <= 0.04 AS INTEGER) AS flagged
FROM (
    SELECT feature, (greatest(kept, 1) / tk - greatest(returned, 1) / tr)
                    * ln((greatest(kept, 1) / tk) / (greatest(returned, 1) / tr)) AS term
    FROM (SELECT feature, level, sum(y) AS returned, sum(1 - y) AS kept FROM long GROUP BY ALL), tot
) GROUP BY feature
