-- uses: fix_steps
WITH RECURSIVE standing AS MATERIALIZED (
    SELECT id, latitude, longitude FROM fix_steps WHERE step_s <= 300 AND step_m <= 20
), near AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM standing AS a
    JOIN standing AS b ON b.latitude BETWEEN a.latitude - 0.0003 AND a.latitude + 0.0003
    WHERE sqrt(((a.latitude - b.latitude) * 111000) ** 2
        + ((a.longitude - b.longitude) * 85000) ** 2) <= 25
), clusters (id, cluster_id) USING KEY (id) AS (
    SELECT id, id FROM near GROUP BY id HAVING count(*) >= 5
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM clusters AS changed
    JOIN near USING (id)
    JOIN recurring.clusters AS known ON known.id = other AND changed.cluster_id < known.cluster_id
    GROUP BY other
)
SELECT near.id, count(*) >= 5 AS is_core, min(cluster_id) AS cluster_id
FROM near
LEFT JOIN clusters ON clusters.id = other
GROUP BY near.id
