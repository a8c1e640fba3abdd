-- uses: fact_measurement, dimension_members, registry_editions
WITH members AS (
    SELECT key_column, key_value FROM dimension_members WHERE key_column NOT IN ('id_provedor', 'id_configuracao')
    UNION ALL
    SELECT 'id_provedor', id_provedor FROM registry_editions WHERE revised
    GROUP BY estado, localidade, cidade, estacao, rede, id_provedor
    UNION ALL
    SELECT 'id_configuracao', id_configuracao FROM registry_editions WHERE revised
    GROUP BY estacao, rede, sensor, tipo_bb_sp, sn_sensor, das, sn_das, ativa, id_configuracao
), used AS (
    SELECT key_column, key_value, count(*) AS fact_count
    FROM (SELECT * EXCLUDE (id_objeto_dados) FROM fact_measurement)
    UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (COLUMNS('^id_.*')))
    GROUP BY ALL
)
SELECT key_column, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN count(members.key_value) = 0 THEN 'missing'
        ELSE 'ambiguous' END AS problem,
    count(members.key_value) AS dimension_rows, fact_count
FROM used LEFT JOIN members USING (key_column, key_value)
GROUP BY key_column, key_value, fact_count HAVING dimension_rows <> 1
