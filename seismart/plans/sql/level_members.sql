-- uses: dim_measurement_time, dim_measurement_date, dim_provider, dim_configuration, dim_data_object, label_members
-- Each member's level, path, [name, value, type] attributes, roll-up property and parent.
WITH times AS (FROM dim_measurement_time WHERE id_tempo IS NOT NULL),
dates AS (FROM dim_measurement_date WHERE id_data IS NOT NULL),
places AS (
    SELECT *, pais || '/' || coalesce($iri_safe(estado), '!') AS state_path,
        state_path || '/' || coalesce($iri_safe(cidade), '!') AS city_path,
        city_path || '/' || coalesce($iri_safe(localidade), '!') AS locality_path
    FROM dim_provider WHERE id_provedor IS NOT NULL
)
SELECT 'Second' AS level_name, id_tempo AS path,
    [['secondNum', segundo::VARCHAR, 'integer'],
        ['timestamp', strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%fZ'), 'dateTime']] AS attributes,
    'inMinute' AS property, concat('minute/', hora, '/', minuto) AS parent
FROM times
UNION SELECT 'Minute', concat(hora, '/', minuto), [['minuteNum', minuto::VARCHAR, 'integer']], 'inHour', 'hour/' || hora
FROM times
UNION SELECT 'Hour', hora::VARCHAR, [['hourNum', hora::VARCHAR, 'integer']], NULL, NULL FROM times
UNION SELECT 'Day', id_data, [['dayNum', dia::VARCHAR, 'integer'], ['date', data::VARCHAR, 'date']],
    'inMonth', concat('month/', ano, '/', mes) FROM dates
UNION SELECT 'Month', concat(ano, '/', mes), [['monthNum', mes::VARCHAR, 'integer']], 'inYear', 'year/' || ano
FROM dates
UNION SELECT 'Year', ano::VARCHAR, [['yearNum', ano::VARCHAR, 'integer']], NULL, NULL FROM dates
UNION SELECT 'Station', id_provedor,
    [['station', estacao, 'string'], ['network', rede, 'string'], ['latitude', $float_text(latitude), 'decimal'],
     ['longitude', $float_text(longitude), 'decimal'], ['height', $float_text(altitude), 'decimal']],
    'inLocal', 'locality/' || locality_path FROM places
UNION SELECT 'Locality', locality_path, [['locality', localidade, 'string']], 'inCity', 'city/' || city_path FROM places
UNION SELECT 'City', city_path, [['city', cidade, 'string']], 'inState', 'state/' || state_path FROM places
UNION SELECT 'State', state_path, [['state', estado, 'string']], 'inCountry', 'country/' || pais FROM places
UNION SELECT 'Country', pais, [['country', pais, 'string']], NULL, NULL FROM places
UNION SELECT 'Configuration', id_configuracao,
    [['sensor', sensor, 'string'], ['sensorType', tipo_resposta_sensor, 'string'],
        ['sensorNumber', num_serie_sensor, 'string'],
     ['das', das, 'string'], ['dasNumber', num_serie_das, 'string']], NULL, NULL FROM dim_configuration
         WHERE id_configuracao IS NOT NULL
UNION SELECT 'DataObject', $iri_safe(id_objeto_dados),
    [['sourceID', id_objeto_dados, 'string'], ['tittle', title, 'string'], ['format', file_format, 'string'],
        ['channel', channel, 'string']],
    NULL, NULL FROM dim_data_object
UNION SELECT 'Status', sha256(member), [['statusSource', member, 'string']], NULL, NULL FROM label_members
WHERE table_name = 'dim_Status'
UNION SELECT 'Licence', sha256(member), [['licenceType', member, 'string']], NULL, NULL FROM label_members
WHERE table_name = 'dim_Licenca'
UNION SELECT 'Permissions', sha256(member),
    [['role', split_part(member, '|', 1), 'string'], ['anom', (member LIKE '%sim')::VARCHAR, 'boolean']], NULL, NULL
    FROM label_members WHERE table_name = 'dim_Permissoes'
