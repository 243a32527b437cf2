-- Month-by-month warnings with weights and thresholds learned from earlier months only.
WITH lines AS (
    SELECT DISTINCT ON (order_item_id) order_item_id, user_id, item_id, "return" AS y,
           CAST(item_price AS DECIMAL(18, 2)) AS v, strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') AS month
    FROM order_lines
),
months AS (SELECT DISTINCT month FROM lines WHERE month IS NOT NULL),
tot AS (
    SELECT m.month, sum(y)::DOUBLE AS tr, sum(1 - y)::DOUBLE AS tk
    FROM months m JOIN lines l ON l.month < m.month GROUP BY 1 HAVING sum(y) > 0 AND sum(1 - y) > 0
),
lvl AS (
    SELECT m.month, f, level, sum(y)::DOUBLE AS r, sum(1 - y)::DOUBLE AS k
    FROM months m JOIN (SELECT month, y, 'user' AS f, user_id AS level FROM lines
                        UNION ALL SELECT month, y, 'item', item_id FROM lines) l ON l.month < m.month
    GROUP BY 1, 2, 3
),
woe AS (
    SELECT month, f, level,
           CASE WHEN k = 0 THEN ln((r * tk + tr) / tr)
                WHEN r = 0 THEN ln(tk / (k * tr + tk))
                ELSE ln((r / tr) / (k / tk)) END AS woe
    FROM lvl JOIN tot USING (month)
),
scored AS (
    SELECT l.month, y, v, round(1.0 / (1.0 + exp(-(coalesce(wu.woe, 0) + coalesce(wi.woe, 0)))), 6) AS p
    FROM lines l JOIN tot USING (month)
    LEFT JOIN woe wu ON wu.month = l.month AND wu.f = 'user' AND wu.level IS NOT DISTINCT FROM l.user_id
    LEFT JOIN woe wi ON wi.month = l.month AND wi.f = 'item' AND wi.level IS NOT DISTINCT FROM l.item_id
),
curve AS (
    SELECT month, i / 100 AS t,
           sum(CASE WHEN (p > i / 100)::INT = y THEN 0 WHEN p > i / 100 THEN -0.5 * v ELSE -(7.5 + 0.25 * v) END) AS cost
    FROM scored, range(0, 101) r(i) GROUP BY 1, 2
),
past AS (
    SELECT m.month, c.t, sum(c.cost) AS cost FROM tot m JOIN curve c ON c.month < m.month GROUP BY 1, 2
),
chosen AS (
    SELECT tot.month, coalesce(b.t, 0.5) AS threshold
    FROM tot LEFT JOIN (SELECT DISTINCT ON (month) month, t FROM past ORDER BY month, cost DESC, t) b USING (month)
),
result AS (
    SELECT month, count(*) AS lines, sum((p > threshold)::INT)::BIGINT AS warned, threshold::DOUBLE AS threshold,
           sum(CASE WHEN (p > threshold)::INT = y THEN 0 WHEN p > threshold THEN -0.5 * v
                    ELSE -(7.5 + 0.25 * v) END)::DOUBLE AS cost,
           sum(CASE WHEN y = 1 THEN -(7.5 + 0.25 * v) ELSE 0 END)::DOUBLE AS never_cost
    FROM scored JOIN chosen USING (month) GROUP BY month, threshold
)
SELECT *, CASE WHEN never_cost <> 0 THEN -(cost - never_cost) / never_cost END AS saving FROM result
