SELECT column_name,
       count(*) - count(content) AS null_rows,
       count(*) AS total_rows,
       100 * null_rows / total_rows AS null_pct
FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
