-- Fisher and separation scores per numeric feature.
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
imp AS (
    SELECT *, coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM cl)) AS age_f,
           coalesce(CAST(deliver_time AS DOUBLE), (SELECT median(CAST(deliver_time AS DOUBLE)) FROM cl)) AS dt_f
    FROM cl
),
bimp AS (SELECT *, count(*) OVER (PARTITION BY user_id, order_date) AS basket_size FROM imp),
long AS (
    SELECT 'age' AS feature, CAST(age_f AS DOUBLE) AS x, "return" AS y FROM bimp
    UNION ALL SELECT 'deliver_time' AS feature, CAST(dt_f AS DOUBLE) AS x, "return" AS y FROM bimp
    UNION ALL SELECT 'item_price' AS feature, CAST(item_price AS DOUBLE) AS x, "return" AS y FROM bimp
    UNION ALL SELECT 'account_age_order' AS feature, CAST(account_age_order AS DOUBLE) AS x, "return" AS y FROM bimp
    UNION ALL SELECT 'basket_size' AS feature, CAST(basket_size AS DOUBLE) AS x, "return" AS y FROM bimp
)
SELECT feature,
       CASE WHEN s0 + s1 <> 0 THEN ((m0 - m) ^ 2 + (m1 - m) ^ 2) / (s0 + s1) END AS fisher,
       CASE WHEN s0 + s1 <> 0 THEN abs(m1 - m0) / sqrt(s0 + s1) END AS separation
FROM (
    SELECT feature, avg(x) FILTER (WHERE y = 0) AS m0, avg(x) FILTER (WHERE y = 1) AS m1, avg(x) AS m,
           var_samp(x) FILTER (WHERE y = 0) AS s0, var_samp(x) FILTER (WHERE y = 1) AS s1
    FROM long GROUP BY feature
)
