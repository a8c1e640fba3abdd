-- uses: member_triples
SELECT * EXCLUDE (level_name) FROM member_triples
WHERE level_name IN ('Station', 'Locality', 'City', 'State', 'Country')
