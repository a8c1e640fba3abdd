WITH releases AS (
    SELECT graph_name, subj AS subject, pred AS predicate, obj AS object, obj_kind AS object_kind, datatype, lang,
        if(starts_with(subj, '_:') OR obj_kind = 'bnode', graph_name, '') AS scope
    FROM graph_triples
), earlier AS (SELECT * EXCLUDE (graph_name) FROM releases WHERE graph_name = 'release_1'),
later AS (SELECT * EXCLUDE (graph_name) FROM releases WHERE graph_name = 'release_2')
SELECT 'delete' AS change_kind, * EXCLUDE (scope) FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'insert', * EXCLUDE (scope) FROM (FROM later EXCEPT FROM earlier)
