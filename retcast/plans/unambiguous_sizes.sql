-- Size tokens occurring exactly once over all lists.
SELECT size_token, min(category) AS category FROM size_lists GROUP BY size_token HAVING count(*) = 1
