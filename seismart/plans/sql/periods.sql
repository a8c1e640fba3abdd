-- uses: registry_editions
SELECT * EXCLUDE (revised) FROM registry_editions WHERE NOT revised
