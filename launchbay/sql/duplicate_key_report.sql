-- Ids on two or more rows, with the number of different full rows among them.
SELECT 'companies' AS table_name, id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT companies) AS BIGINT) AS distinct_rows
FROM companies WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'shuttles', id, count(*), count(DISTINCT shuttles)
FROM shuttles WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
