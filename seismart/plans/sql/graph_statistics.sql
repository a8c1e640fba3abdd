SELECT graph_name, pred AS predicate, count(*) AS triple_count, count(DISTINCT subj) AS subject_count,
    count(DISTINCT [obj, obj_kind, datatype, lang]) AS object_count,
        count(*) FILTER (obj_kind = 'literal') AS literal_count
FROM (SELECT DISTINCT * FROM graph_triples) GROUP BY graph_name, ROLLUP (pred)
