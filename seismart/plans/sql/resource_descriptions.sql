WITH RECURSIVE triples AS (SELECT DISTINCT * FROM graph_triples),
reached(graph_name, resource, node, hops) USING KEY (graph_name, resource, node) AS (
    SELECT DISTINCT graph_name, subj, obj, 1 FROM triples WHERE obj_kind = 'bnode' AND NOT starts_with(subj, '_:')
    UNION ALL
    SELECT DISTINCT r.graph_name, r.resource, t.obj, r.hops + 1
    FROM reached AS r JOIN triples AS t ON t.graph_name = r.graph_name AND t.subj = r.node AND t.obj_kind = 'bnode'
    WHERE NOT EXISTS (
        FROM recurring.reached AS known
        WHERE known.graph_name = r.graph_name AND known.resource = r.resource AND known.node = t.obj)
), nodes AS (
    SELECT graph_name, resource, node, max(hops) AS hops
    FROM (FROM reached UNION ALL SELECT graph_name, subj, subj, 0 FROM triples WHERE NOT starts_with(subj, '_:'))
    GROUP BY ALL
)
SELECT graph_name, resource, sum(own)::BIGINT AS triple_count, count(*) FILTER (hops > 0) AS blank_count,
    max(hops) AS max_depth
FROM nodes LEFT JOIN (SELECT graph_name, subj AS node, count(*) AS own FROM triples
    GROUP BY ALL) USING (graph_name, node)
GROUP BY graph_name, resource
