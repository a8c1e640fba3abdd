WITH links AS (SELECT * FROM graph_triples WHERE graph_name = 'release_2' AND obj_kind = 'iri'),
paths AS (
    SELECT a.subj AS observation, a.obj AS station, d.obj AS state_iri
    FROM links AS a
    JOIN links AS b ON b.subj = a.obj
    JOIN links AS c ON c.subj = b.obj
    JOIN links AS d ON d.subj = c.obj
    WHERE a.pred = 'http://example.org/dw_ontology#LevelStation' AND b.pred = 'http://example.org/dw_ontology#inLocal'
        AND c.pred = 'http://example.org/dw_ontology#inCity' AND d.pred = 'http://example.org/dw_ontology#inState'
), samples AS (
    SELECT subj AS observation, max($integer(obj)) AS points FROM graph_triples
    WHERE graph_name = 'release_2' AND pred = 'http://example.org/dw_ontology#numberOfPoints' GROUP BY subj
)
SELECT state_iri, count(*) AS observation_count,
    (SELECT count(DISTINCT station) FROM paths WHERE paths.state_iri = reached.state_iri) AS station_count,
    sum(coalesce(points, 0))::BIGINT AS points_sum
FROM (SELECT DISTINCT state_iri, observation FROM paths) AS reached LEFT JOIN samples USING (observation)
GROUP BY state_iri
