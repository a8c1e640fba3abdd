-- uses: level_members
WITH named AS (SELECT *, 'http://example.org/dw/' || lower(level_name) || '/' || path AS subject FROM level_members)
SELECT level_name, subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate,
    'http://example.org/dw_ontology#Level' || level_name AS object, NULL AS datatype
FROM named
UNION
SELECT level_name, subject, 'http://example.org/dw_ontology#' || stated[1], stated[2],
    'http://www.w3.org/2001/XMLSchema#' || stated[3]
FROM (SELECT level_name, subject, unnest(attributes) AS stated FROM named) WHERE stated[2] IS NOT NULL
