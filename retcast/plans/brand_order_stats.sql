-- Age and price statistics per brand.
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
SELECT brand_id, avg(age) AS age_mean, median(CAST(age AS DOUBLE)) AS age_median, min(age) AS age_min, max(age) AS age_max,
       max(age) - min(age) AS age_range, median(item_price) AS price_median, min(item_price) AS price_min,
       max(item_price) AS price_max, max(item_price) - min(item_price) AS price_range, count(*) AS lines,
       count(DISTINCT item_id) AS items, count(DISTINCT item_color) AS colors
FROM cl GROUP BY brand_id
