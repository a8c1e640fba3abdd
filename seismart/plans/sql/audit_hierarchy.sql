-- uses: dim_provider
SELECT child_level, child, count(DISTINCT parent) AS parent_count, count(*) - count(parent) AS orphan_rows
FROM (
    SELECT unnest(['station', 'locality', 'city', 'state']) AS child_level,
        unnest([id_provedor, localidade, cidade, estado]) AS child, unnest([localidade, cidade, estado, pais]) AS parent
    FROM dim_provider
)
WHERE child IS NOT NULL GROUP BY child_level, child HAVING parent_count > 1 OR orphan_rows > 0
