-- uses: landing_cells
SELECT column_name,
    CASE WHEN bool_and($integer(cell) IS NOT NULL) FILTER (is_value) THEN 'bigint'
        WHEN bool_and($number(cell) IS NOT NULL) FILTER (is_value) THEN 'double'
        WHEN bool_and($instant(cell) IS NOT NULL) FILTER (is_value) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(DISTINCT file_path) AS file_count, count(*) FILTER (is_value) AS value_count
FROM (SELECT *, record > 0 AND cell IS NOT NULL AS is_value FROM landing_cells)
GROUP BY column_name
