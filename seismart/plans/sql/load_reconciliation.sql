-- uses: facts
SELECT network, count(*) AS source_rows, count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(*) FILTER (m = 0) AS lost_rows,
    sum(greatest(m - 1, 0))::BIGINT AS extra_rows, sum(m)::BIGINT AS fact_rows,
    sum(points)::BIGINT AS source_points, sum(if(m = 0, points, 0))::BIGINT AS lost_points,
    sum(greatest(m - 1, 0) * points)::BIGINT AS extra_points, sum(m * points)::BIGINT AS fact_points
FROM (
    SELECT network, record_id, coalesce(npts, 0) AS points, coalesce(matches, 0) AS m
    FROM recordings LEFT JOIN (SELECT record_id, count(DISTINCT registry_id) AS matches FROM facts
        GROUP BY ALL) USING (record_id)
)
GROUP BY network
