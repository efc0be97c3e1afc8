SELECT file_path,
       if(min(arrived_at) < TIMESTAMP '2025-01-01', 1, 2) AS load_run,
       year_partition,
       count(*) AS stored_rows,
       count(Coordx + Coordy) AS located_rows
FROM lines
GROUP BY ALL
