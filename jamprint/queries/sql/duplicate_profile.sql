SELECT count(*) AS total_rows,
       count(DISTINCT bronze) AS distinct_rows,
       total_rows - distinct_rows AS duplicate_rows,
       100 * duplicate_rows / nullif(total_rows, 0) AS duplicate_pct
FROM bronze
