-- uses: observation_triples
SELECT subject AS observation, measure, if(count(object) = 0, 'missing', 'contradictory') AS problem
FROM (
    SELECT subject, unnest(['size', 'numberOfPoints', 'delta', 'samplingRate', 'calibration']) AS measure
    FROM observation_triples WHERE predicate LIKE '%#type'
)
LEFT JOIN (SELECT *, split_part(predicate, '#', 2) AS measure FROM observation_triples) USING (subject, measure)
GROUP BY subject, measure HAVING count(object) <> 1
