-- uses: member_triples
SELECT * EXCLUDE (level_name) FROM member_triples
WHERE level_name IN ('Configuration', 'DataObject', 'Status', 'Licence', 'Permissions')
