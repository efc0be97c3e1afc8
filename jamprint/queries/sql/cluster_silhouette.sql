WITH moments AS (
    SELECT cluster_id AS other, feature, count(*) AS members, sum(filled) AS total,
           sum(filled ** 2) AS squares
    FROM cluster_cells
    GROUP BY ALL
),
summed AS (
    SELECT id, cluster_id, other, members,
           sum(members * filled ** 2 - 2 * filled * total + squares) AS squared
    FROM cluster_cells JOIN moments USING (feature)
    GROUP BY ALL
),
means AS (
    SELECT id, cluster_id,
           min(squared / nullif(members - 1, 0)) FILTER (other = cluster_id) AS a,
           min(squared / members) FILTER (other != cluster_id) AS b
    FROM summed
    GROUP BY ALL
)
SELECT cluster_id,
       count(*) AS locations,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL) AS silhouette
FROM means
GROUP BY ALL
