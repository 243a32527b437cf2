-- Colour group by exact spelling.
WITH raw AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT r.order_item_id, r.item_color, coalesce(c.color_group, 'other') AS color_group
FROM raw r LEFT JOIN color_map c ON r.item_color = c.item_color
