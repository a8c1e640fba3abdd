-- uses: filled_templates
SELECT DISTINCT s.term AS subject, $full_iri(pred) AS predicate, o.term AS object, obj_kind AS object_kind,
    $full_iri(r.datatype) AS datatype, lang
FROM mapping_rules AS r
JOIN filled_templates AS s ON s.rule_id = r.rule_id AND s.side = 'subject'
JOIN filled_templates AS o ON o.rule_id = r.rule_id AND o.side = 'object' AND o.row_hash = s.row_hash
WHERE parent_table IS NULL
