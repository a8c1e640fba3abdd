-- uses: level_members
SELECT DISTINCT 'http://example.org/dw/' || lower(level_name) || '/' || path AS subject,
    'http://example.org/dw_ontology#' || property AS predicate, 'http://example.org/dw/' || parent AS object
FROM level_members WHERE parent IS NOT NULL
