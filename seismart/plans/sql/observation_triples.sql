-- uses: fact_measurement
WITH named AS (
    SELECT *, 'http://example.org/dw/observation/'
        || sha256(concat(id_objeto_dados, '|', id_tempo_inicio_medicao, '|', id_tempo_fim_medicao, '|',
            id_configuracao)) AS subject
    FROM fact_measurement
), links AS (
    SELECT subject, unnest(['Second', 'Day', 'Station', 'Status', 'Licence', 'Permissions', 'Configuration',
        'DataObject']) AS name,
        unnest([id_tempo_inicio_medicao, id_data_inicio_medicao, id_provedor, id_status, id_licenca, id_permissoes,
            id_configuracao,
            $iri_safe(id_objeto_dados)]) AS member
    FROM named
), numbers AS (
    SELECT subject, unnest(['size', 'numberOfPoints', 'delta', 'samplingRate', 'calibration']) AS name,
        unnest([tamanho::VARCHAR, numero_de_pontos::VARCHAR, $float_text(delta), $float_text(taxa_de_amostragem),
            $float_text(calibracao)]) AS digits
    FROM named
)
SELECT subject, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS predicate,
    'http://purl.org/linked-data/cube#Observation' AS object, NULL AS datatype
FROM named
UNION
SELECT subject, 'http://example.org/dw_ontology#Level' || name,
    'http://example.org/dw/' || lower(name) || '/' || member, NULL
FROM links WHERE member IS NOT NULL
UNION
SELECT subject, 'http://example.org/dw_ontology#' || name, digits,
    'http://www.w3.org/2001/XMLSchema#' || if(name = 'numberOfPoints', 'integer', 'decimal')
FROM numbers WHERE digits IS NOT NULL
