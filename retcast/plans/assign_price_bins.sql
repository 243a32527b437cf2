-- Equal-frequency price bin of labelled and pending lines.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
n AS (SELECT count(*) AS total, CAST(round_even(count(*) / 23.0, 0) AS BIGINT) AS step FROM raw),
vals AS (
    SELECT item_price AS v, sum(count(*)) OVER (ORDER BY item_price) AS cum FROM raw GROUP BY item_price
),
tg AS (
    SELECT t FROM (SELECT unnest(range(step, total + 1, step)) AS t FROM n)
    UNION
    SELECT total FROM n WHERE (SELECT count(*) FROM (SELECT unnest(range(step, total + 1, step)) FROM n)) < 23
),
e1 AS (SELECT DISTINCT (SELECT max(v) FROM vals WHERE cum <= t) AS edge FROM tg),
e2 AS (
    SELECT edge FROM e1 WHERE edge IS NOT NULL AND edge > 0
    UNION SELECT max(v) FROM vals HAVING max(v) > coalesce((SELECT max(edge) FROM e1), -1) AND max(v) > 0
),
bins AS (
    SELECT 0 AS bin_no, 0.0 AS lo, 0.0 AS hi
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY edge) AS INTEGER), coalesce(lag(edge) OVER (ORDER BY edge), 0.0), edge FROM e2
)
SELECT order_item_id, source,
       CAST(CASE WHEN item_price = 0 THEN 0
                 WHEN item_price > 0 THEN coalesce((SELECT min(bin_no) FROM bins WHERE bin_no > 0 AND item_price <= hi),
                                                   (SELECT max(bin_no) FROM bins)) END AS INTEGER) AS bin_no
FROM (SELECT order_item_id, item_price, 'labelled' AS source FROM raw
      UNION ALL
      SELECT order_item_id, item_price, 'pending' FROM (SELECT DISTINCT ON (order_item_id) * FROM pending_lines))
