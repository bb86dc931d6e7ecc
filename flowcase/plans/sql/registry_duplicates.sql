-- Registry URLs stored more than once, and file names shared by several URLs.
SELECT 'url' AS kind, url AS value, count(*) AS n_rows, count(DISTINCT filename) AS n_distinct
FROM process_registry GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'filename', filename, count(*), count(DISTINCT url)
FROM process_registry GROUP BY filename HAVING count(DISTINCT url) > 1
