-- Imputed numeric columns z-scaled.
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
)
SELECT order_item_id,
       CASE WHEN stddev_samp(age_f) OVER () > 0 THEN (age_f - avg(age_f) OVER ()) / stddev_samp(age_f) OVER () ELSE 0.0 END AS age,
       CASE WHEN stddev_samp(dt_f) OVER () > 0 THEN (dt_f - avg(dt_f) OVER ()) / stddev_samp(dt_f) OVER () ELSE 0.0 END AS deliver_time,
       CASE WHEN stddev_samp(item_price) OVER () > 0 THEN (item_price - avg(item_price) OVER ()) / stddev_samp(item_price) OVER () ELSE 0.0 END AS item_price,
       CASE WHEN stddev_samp(account_age_order) OVER () > 0 THEN (account_age_order - avg(account_age_order) OVER ()) / stddev_samp(account_age_order) OVER () ELSE 0.0 END AS account_age_order
FROM imp
