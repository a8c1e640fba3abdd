-- uses: mapped_cells
WITH templates AS (
    SELECT rule_id, 'subject' AS side, lower(source_table) AS table_name, subj_template AS template, true AS is_iri
    FROM mapping_rules
    UNION ALL
    SELECT rule_id, 'object', lower(coalesce(parent_table, source_table)), obj_template,
        obj_kind = 'iri' OR parent_table IS NOT NULL
    FROM mapping_rules
), pieces AS (
    SELECT * EXCLUDE (parts), unnest(parts) AS piece, unnest(range(len(parts))) AS place
    FROM (SELECT *, [''] || regexp_extract_all($full_iri(template), '\{[^{}]*\}|[^{]+|\{') AS parts FROM templates)
), placed AS (
    SELECT *, if(piece LIKE '{%}', lower(piece[2:-2]), NULL) AS column_name
    FROM pieces JOIN (SELECT DISTINCT table_name, row_hash FROM mapped_cells) USING (table_name)
)
SELECT rule_id, side, table_name, row_hash,
    string_agg(CASE WHEN column_name IS NULL THEN piece WHEN is_iri THEN $iri_safe(cell) ELSE cell END,
        '' ORDER BY place) AS term
FROM placed LEFT JOIN mapped_cells USING (table_name, row_hash, column_name)
GROUP BY rule_id, side, table_name, row_hash HAVING count(column_name) = count(cell)
