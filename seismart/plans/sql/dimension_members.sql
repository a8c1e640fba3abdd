-- uses: dimension_keys, dimension_cells, label_members
SELECT table_name, column_name AS key_column, cell AS key_value
FROM dimension_keys JOIN dimension_cells USING (table_name, column_name)
UNION ALL
SELECT table_name, column_name, sha256(member) FROM dimension_keys JOIN label_members USING (table_name)
