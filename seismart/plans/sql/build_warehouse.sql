-- uses: dimension_keys, dimension_cells, dimension_members, fact_measurement
SELECT k.table_name, count(m.key_column) AS row_count, count(DISTINCT m.key_value) AS key_count,
    (SELECT count(*) FROM dimension_cells AS c WHERE c.table_name = k.table_name AND c.cell IS NULL) AS null_cells
FROM dimension_keys AS k LEFT JOIN dimension_members AS m ON m.table_name = k.table_name
GROUP BY k.table_name
UNION ALL
SELECT 'fact_Medicao', count(*), count(DISTINCT id_objeto_dados),
    (SELECT count(*) FROM (SELECT COLUMNS(*) IS NULL FROM fact_measurement) UNPIVOT (is_null FOR name IN (COLUMNS(*)))
        WHERE is_null)
FROM fact_measurement
