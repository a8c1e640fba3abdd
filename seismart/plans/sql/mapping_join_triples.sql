-- uses: filled_templates, mapped_cells
WITH keyed AS (
    SELECT rule_id, side, term, pred, cell
    FROM mapping_rules JOIN filled_templates USING (rule_id) JOIN mapped_cells USING (table_name, row_hash)
    WHERE parent_table IS NOT NULL AND column_name = lower(if(side = 'subject', child_column, parent_column))
)
SELECT DISTINCT s.term AS subject, $full_iri(s.pred) AS predicate, o.term AS object
FROM keyed AS s JOIN keyed AS o USING (rule_id, cell) WHERE s.side = 'subject' AND o.side = 'object'
