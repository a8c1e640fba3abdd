WITH RECURSIVE edges AS (
    SELECT DISTINCT subj, obj FROM graph_triples
    WHERE graph_name IN ('release_2', 'gazetteer') AND obj_kind = 'iri'
        AND regexp_full_match(pred, 'http://example\.org/(ont#within|dw_ontology#in(Local|City|State|Country))')
), paths(member, ancestor, hops) USING KEY (member, ancestor) AS (
    SELECT subj, obj, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.member, e.obj, p.hops + 1 FROM paths AS p JOIN edges AS e ON e.subj = p.ancestor
    WHERE NOT EXISTS (FROM recurring.paths AS known WHERE known.member = p.member AND known.ancestor = e.obj)
)
SELECT * FROM paths
