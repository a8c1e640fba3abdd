-- uses: member_triples
SELECT * EXCLUDE (level_name) FROM member_triples
WHERE level_name IN ('Second', 'Minute', 'Hour', 'Day', 'Month', 'Year')
