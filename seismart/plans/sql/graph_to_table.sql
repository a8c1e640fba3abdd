WITH single AS (
    SELECT subj, pred, min(obj) AS obj FROM graph_triples WHERE graph_name = 'release_2'
    GROUP BY ALL HAVING count(DISTINCT obj) = 1
), texts AS (
    SELECT subj, min(obj) FILTER (pred = 'http://example.org/dw_ontology#LevelStation') AS station,
        min(obj) FILTER (pred = 'http://example.org/dw_ontology#date') AS date_text,
        min(obj) FILTER (pred = 'http://example.org/dw_ontology#samplingRate') AS rate_text,
        min(obj) FILTER (pred = 'http://example.org/dw_ontology#numberOfPoints') AS points_text
    FROM single GROUP BY subj
)
SELECT subj AS observation, station, $iso_date(date_text) AS obs_date,
    if(regexp_full_match(rate_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND isfinite(try_cast(rate_text AS DOUBLE)),
        try_cast(rate_text AS DOUBLE), NULL) AS sampling_rate,
    $integer(points_text) AS points,
    station IS NOT NULL AND obs_date IS NOT NULL AND sampling_rate IS NOT NULL AND points IS NOT NULL AS is_complete
FROM (
    SELECT DISTINCT subj FROM graph_triples
    WHERE graph_name = 'release_2' AND pred = 'rdf:type' AND obj = 'http://example.org/ont#Observation'
) LEFT JOIN texts USING (subj)
