SELECT gold.*, readings
FROM gold
JOIN (SELECT id, count(*) AS readings FROM profile_lines GROUP BY id) AS counted
    ON gold.id IS NOT DISTINCT FROM counted.id
