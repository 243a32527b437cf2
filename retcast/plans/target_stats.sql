-- Brand and item return rate and count on pending lines.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT p.order_item_id, b.rate AS brand_rate, coalesce(b.n, 0) AS brand_lines, i.rate AS item_rate, coalesce(i.n, 0) AS item_lines
FROM (SELECT DISTINCT ON (order_item_id) * FROM pending_lines) p
LEFT JOIN (SELECT brand_id, avg("return") AS rate, count(*) AS n FROM raw GROUP BY brand_id) b USING (brand_id)
LEFT JOIN (SELECT item_id, avg("return") AS rate, count(*) AS n FROM raw GROUP BY item_id) i USING (item_id)
