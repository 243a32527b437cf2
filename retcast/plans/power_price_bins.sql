-- Power-of-two price bins with rates.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
mx AS (SELECT max(item_price) AS m FROM raw),
e AS (
    SELECT CAST(pow(2, i) AS DOUBLE) AS edge FROM range(1, 11) t(i), mx WHERE pow(2, i) < m
    UNION SELECT m FROM mx WHERE m > 0
),
bins AS (
    SELECT 0 AS bin_no, 0.0 AS lo, 0.0 AS hi
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY edge) AS INTEGER), coalesce(lag(edge) OVER (ORDER BY edge), 0.0), edge FROM e
)
SELECT b.bin_no, b.lo, b.hi, count(r.order_item_id) AS lines, coalesce(sum(r."return"), 0) AS returned,
       CASE WHEN count(r.order_item_id) > 0 THEN sum(r."return") / count(r.order_item_id) END AS rate
FROM bins b LEFT JOIN raw r
  ON (b.bin_no = 0 AND r.item_price = 0) OR (b.bin_no > 0 AND r.item_price > b.lo AND r.item_price <= b.hi)
GROUP BY b.bin_no, b.lo, b.hi
