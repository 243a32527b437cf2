-- Pending lines encoded with labelled-line WOE.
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
bk AS (SELECT *, count(*) OVER (PARTITION BY user_id, order_date) AS basket_size FROM cl),
long AS (
    SELECT 'user_id' AS feature, CAST(user_id AS VARCHAR) AS level, "return" AS y FROM bk
    UNION ALL SELECT 'item_id', CAST(item_id AS VARCHAR), "return" FROM bk
    UNION ALL SELECT 'item_size', item_size, "return" FROM bk
    UNION ALL SELECT 'brand_id', CAST(brand_id AS VARCHAR), "return" FROM bk
    UNION ALL SELECT 'basket_size', CAST(basket_size AS VARCHAR), "return" FROM bk
),
tot AS (SELECT CAST(sum("return") AS DOUBLE) AS tr, CAST(sum(1 - "return") AS DOUBLE) AS tk FROM cl),
cnt AS (SELECT feature, level, sum(y) AS returned, sum(1 - y) AS kept FROM long GROUP BY feature, level),
woe AS (
    SELECT feature, level, returned, kept,
           CASE WHEN returned = 0 AND kept = 0 THEN 0.0
                WHEN kept = 0 THEN ln((returned * tk + tr) / tr)
                WHEN returned = 0 THEN ln(tk / (kept * tr + tk))
                ELSE ln((returned / tr) / (kept / tk)) END AS woe
    FROM cnt, tot
),
praw AS (SELECT DISTINCT ON (order_item_id) * FROM pending_lines),
pclean AS (
    SELECT order_item_id,
           CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
           CASE WHEN delivery_date IN ('?', '1990-12-31') THEN NULL
                ELSE CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) END AS delivery_date,
           CASE WHEN delivery_date = '?' THEN 1 ELSE 0 END AS no_return,
           item_id, upper(item_size) AS item_size, item_color, brand_id, item_price, user_id, user_title,
           CASE WHEN user_dob = '?' THEN NULL ELSE CAST(try_strptime(user_dob, '%Y-%m-%d') AS DATE) END AS user_dob,
           CASE WHEN user_dob = '?' THEN 1 ELSE 0 END AS age_na,
           user_state,
           CAST(try_strptime(user_reg_date, '%Y-%m-%d') AS DATE) AS user_reg_date
    FROM praw
),
pcl AS (
    SELECT order_item_id, order_date, delivery_date, no_return,
           CAST(delivery_date - order_date AS INTEGER) AS deliver_time,
           strftime(order_date, '%B') AS order_month, strftime(order_date, '%A') AS order_weekday,
           CAST(year(order_date) AS INTEGER) AS order_year,
           item_id, item_size, item_color, brand_id, item_price, user_id, user_title, user_dob, age_na,
           CASE WHEN year(order_date) - year(user_dob) >= 16 AND year(order_date) - year(user_dob) < 100
                THEN CAST(year(order_date) - year(user_dob) AS INTEGER) END AS age,
           user_state, user_reg_date,
           CAST(order_date - user_reg_date AS INTEGER) AS account_age_order
    FROM pclean
),
pb AS (SELECT *, count(*) OVER (PARTITION BY user_id, order_date) AS basket_size FROM pcl)
SELECT p.order_item_id,
       coalesce(wu.woe, 0.0) AS woe_user, coalesce(wi.woe, 0.0) AS woe_item, coalesce(ws.woe, 0.0) AS woe_size,
       coalesce(wb.woe, 0.0) AS woe_brand, coalesce(wz.woe, 0.0) AS woe_basket_size
FROM pb p
LEFT JOIN woe wu ON wu.feature = 'user_id' AND wu.level = CAST(p.user_id AS VARCHAR)
LEFT JOIN woe wi ON wi.feature = 'item_id' AND wi.level = CAST(p.item_id AS VARCHAR)
LEFT JOIN woe ws ON ws.feature = 'item_size' AND ws.level IS NOT DISTINCT FROM p.item_size
LEFT JOIN woe wb ON wb.feature = 'brand_id' AND wb.level = CAST(p.brand_id AS VARCHAR)
LEFT JOIN woe wz ON wz.feature = 'basket_size' AND wz.level = CAST(p.basket_size AS VARCHAR)
