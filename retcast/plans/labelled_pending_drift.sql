-- Level counts in labelled and pending lines and their share ratio.
WITH trn AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
tst AS (SELECT DISTINCT ON (order_item_id) * FROM pending_lines),
st_a AS (
SELECT 'user_title' AS column_name, user_title AS level FROM trn
UNION ALL
SELECT 'user_state' AS column_name, user_state AS level FROM trn
UNION ALL
SELECT 'item_size' AS column_name, upper(item_size) AS level FROM trn
UNION ALL
SELECT 'item_color' AS column_name, item_color AS level FROM trn
),
st_b AS (
SELECT 'user_title' AS column_name, user_title AS level FROM tst
UNION ALL
SELECT 'user_state' AS column_name, user_state AS level FROM tst
UNION ALL
SELECT 'item_size' AS column_name, upper(item_size) AS level FROM tst
UNION ALL
SELECT 'item_color' AS column_name, item_color AS level FROM tst
)
SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.level, b.level) AS level,
       coalesce(a.n, 0) AS train_count, coalesce(b.n, 0) AS test_count,
       CASE WHEN coalesce(a.n, 0) > 0
            THEN (coalesce(b.n, 0) / (SELECT count(*) FROM tst)) / (a.n / (SELECT count(*) FROM trn)) END AS ratio
FROM (SELECT column_name, level, count(*) AS n FROM st_a GROUP BY ALL) a
FULL JOIN (SELECT column_name, level, count(*) AS n FROM st_b GROUP BY ALL) b
  ON a.column_name = b.column_name AND a.level IS NOT DISTINCT FROM b.level
