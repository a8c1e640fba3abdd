SELECT DISTINCT 'http://example.org/weather/' || $iri_safe(site_name) AS subject,
    'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS predicate,
        'http://www.opengis.net/ont/geosparql#Feature' AS object
FROM weather_sites WHERE site_name <> ''
