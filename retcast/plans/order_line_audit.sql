-- Lines that break each plausibility rule, per source.
WITH raw AS (
    SELECT 'labelled' AS source, order_item_id, order_date, delivery_date, item_size, item_color, user_id, user_title,
           user_dob, user_state, user_reg_date, "return" FROM order_lines
    UNION ALL
    SELECT 'pending', order_item_id, order_date, delivery_date, item_size, item_color, user_id, user_title,
           user_dob, user_state, user_reg_date, NULL FROM pending_lines
),
copies AS (SELECT source, order_item_id, count(*) AS n FROM raw GROUP BY ALL),
conflicts AS (
    SELECT source, user_id FROM raw WHERE user_id IS NOT NULL GROUP BY ALL
    HAVING count(DISTINCT user_title) > 1 OR count(DISTINCT user_dob) > 1
        OR count(DISTINCT user_state) > 1 OR count(DISTINCT user_reg_date) > 1
),
lines AS (
    SELECT DISTINCT ON (source, order_item_id) *,
           CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS ordered,
           CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) AS delivered,
           CAST(try_strptime(user_dob, '%Y-%m-%d') AS DATE) AS born,
           CAST(try_strptime(user_reg_date, '%Y-%m-%d') AS DATE) AS joined
    FROM raw
),
broken AS (
    SELECT l.source, l.order_item_id, unnest([
        {'rule': 'repeated_line', 'b': c.n > 1},
        {'rule': 'placeholder_delivery', 'b': delivery_date = '1990-12-31'},
        {'rule': 'early_delivery', 'b': delivery_date <> '1990-12-31' AND delivered < ordered},
        {'rule': 'implausible_age', 'b': year(ordered) - year(born) < 16 OR year(ordered) - year(born) >= 100},
        {'rule': 'late_signup', 'b': joined > ordered},
        {'rule': 'unmapped_color', 'b': NOT EXISTS (SELECT 1 FROM color_map m WHERE m.item_color = l.item_color)},
        {'rule': 'unmapped_state', 'b': NOT EXISTS (SELECT 1 FROM state_income m WHERE m.user_state = l.user_state)},
        {'rule': 'unmapped_size', 'b': NOT EXISTS (SELECT 1 FROM size_lists m WHERE m.size_token = upper(l.item_size))},
        {'rule': 'customer_conflict', 'b': EXISTS (
            SELECT 1 FROM conflicts k WHERE k.source = l.source AND k.user_id = l.user_id)},
        {'rule': 'returned_undelivered', 'b': delivery_date = '?' AND "return" = 1}]) AS r
    FROM lines l JOIN copies c ON c.source = l.source AND c.order_item_id IS NOT DISTINCT FROM l.order_item_id
)
SELECT source, r.rule AS rule, count(*) FILTER (WHERE r.b) AS lines,
       count(*) FILTER (WHERE r.b) / count(*) AS share
FROM broken
WHERE source = 'labelled' OR r.rule <> 'returned_undelivered'
GROUP BY 1, 2
