-- Cleaned lines without any missing value.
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
SELECT order_item_id, item_id, user_id, item_price, age, deliver_time, "return"
FROM cl
WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL AND deliver_time IS NOT NULL
  AND order_month IS NOT NULL AND order_weekday IS NOT NULL AND order_year IS NOT NULL
  AND item_id IS NOT NULL AND item_size IS NOT NULL AND item_color IS NOT NULL AND brand_id IS NOT NULL
  AND item_price IS NOT NULL AND user_id IS NOT NULL AND user_title IS NOT NULL AND user_dob IS NOT NULL
  AND age IS NOT NULL AND user_state IS NOT NULL AND user_reg_date IS NOT NULL
  AND account_age_order IS NOT NULL AND "return" IS NOT NULL
