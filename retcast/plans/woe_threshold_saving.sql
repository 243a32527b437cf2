-- Cost-optimal warning threshold of a customer + item WOE score on held-out lines.
WITH lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_lines
),
fit AS (SELECT * FROM lines WHERE order_item_id % 3 <> 0),
held AS (SELECT * FROM lines WHERE order_item_id % 3 = 0),
tot AS (SELECT sum("return")::DOUBLE AS tr, sum(1 - "return")::DOUBLE AS tk FROM fit),
lvl AS (
    SELECT 'user' AS f, CAST(user_id AS VARCHAR) AS level, sum("return")::DOUBLE AS r, sum(1 - "return")::DOUBLE AS k
    FROM fit GROUP BY 1, 2
    UNION ALL
    SELECT 'item', CAST(item_id AS VARCHAR), sum("return")::DOUBLE, sum(1 - "return")::DOUBLE
    FROM fit GROUP BY 1, 2
),
woe AS (
    SELECT f, level,
           CASE WHEN r = 0 AND k = 0 THEN 0
                WHEN k = 0 THEN ln((r * tk + tr) / tr)
                WHEN r = 0 THEN ln(tk / (k * tr + tk))
                ELSE ln((r / tr) / (k / tk)) END AS woe
    FROM lvl, tot
),
scored AS (
    SELECT h."return" AS y, CAST(h.item_price AS DECIMAL(18, 2)) AS v,
           CASE WHEN h.delivery_date = '?' THEN 0.0
                ELSE 1.0 / (1.0 + exp(-(coalesce(wu.woe, 0) + coalesce(wi.woe, 0)))) END AS p
    FROM held h
    LEFT JOIN woe wu ON wu.f = 'user' AND wu.level = CAST(h.user_id AS VARCHAR)
    LEFT JOIN woe wi ON wi.f = 'item' AND wi.level = CAST(h.item_id AS VARCHAR)
),
thr AS (SELECT i, i / 100 AS t FROM range(0, 101) r(i)),
curve AS (
    SELECT t, sum(CASE WHEN (p > t)::INT = y THEN 0
                       WHEN p > t THEN -0.5 * v
                       ELSE -(7.5 + 0.25 * v) END) AS cost
    FROM thr, scored GROUP BY t
),
best AS (SELECT t, cost FROM curve ORDER BY cost DESC, t ASC LIMIT 1),
never AS (SELECT sum(CASE WHEN y = 1 THEN -(7.5 + 0.25 * v) ELSE 0 END) AS never_cost FROM scored)
SELECT best.t::DOUBLE AS threshold, best.cost::DOUBLE AS cost, never.never_cost::DOUBLE AS never_cost,
       CASE WHEN never.never_cost = 0 THEN NULL
            ELSE -round_even(((best.cost - never.never_cost) / never.never_cost)::DOUBLE, 4) END AS saving
FROM best, never
