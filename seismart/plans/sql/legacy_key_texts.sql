-- uses: periods
SELECT 'id_provedor' AS key_column, id_provedor AS new_key, provider_text AS key_text FROM periods
WHERE id_provedor IS NOT NULL
UNION
SELECT 'id_configuracao', id_configuracao, configuration_text FROM periods WHERE id_configuracao IS NOT NULL
