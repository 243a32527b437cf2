-- Baskets in which a customer tried several sizes of an item and kept one line.
WITH letters AS (
    SELECT * FROM (VALUES ('XXS', 1), ('XS', 2), ('S', 3), ('M', 4), ('L', 5), ('XL', 6), ('XXL', 7), ('3XL', 8),
                          ('4XL', 9), ('5XL', 10)) t(size, place)
),
lines AS (
    SELECT l.*, t.place AS letter,
           CASE WHEN regexp_full_match(item_size, '[0-9]+') THEN CAST(item_size AS DOUBLE)
                WHEN regexp_full_match(item_size, '[0-9]+\+') THEN CAST(replace(item_size, '+', '.5') AS DOUBLE) END AS number
    FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) l LEFT JOIN letters t ON t.size = upper(item_size)
    WHERE delivery_date <> '?'
),
trials AS (
    SELECT item_id, coalesce(min(letter), min(number)) AS lo, coalesce(max(letter), max(number)) AS hi,
           max(coalesce(letter, number)) FILTER ("return" = 0) AS kept
    FROM lines GROUP BY user_id, order_date, item_id
    HAVING count(*) FILTER ("return" = 0) = 1 AND (count(letter) = count(*) OR count(number) = count(*))
)
SELECT item_id, count(*) AS trials, count(*) FILTER (kept = hi) AS kept_largest, count(*) FILTER (kept = lo) AS kept_smallest,
       (count(*) FILTER (kept = hi) - count(*) FILTER (kept = lo)) / count(*) AS tendency
FROM trials WHERE lo < hi GROUP BY item_id
