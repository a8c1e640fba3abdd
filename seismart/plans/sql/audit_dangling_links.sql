SELECT graph_name, pred AS predicate, obj AS target, count(DISTINCT subj) AS referrer_count
FROM graph_triples AS link
WHERE pred <> 'rdf:type' AND (
    obj_kind = 'iri' AND obj NOT IN (SELECT subj FROM graph_triples)
    OR obj_kind = 'bnode' AND NOT EXISTS (FROM graph_triples AS t
        WHERE t.graph_name = link.graph_name AND t.subj = link.obj))
GROUP BY ALL
