-- uses: dimension_keys, dimension_cells
SELECT lower(k.table_name) AS table_name, c.column_name, count(c.column_name) AS null_count
FROM dimension_keys AS k LEFT JOIN dimension_cells AS c ON c.table_name = k.table_name AND c.cell IS NULL
GROUP BY k.table_name, c.column_name
