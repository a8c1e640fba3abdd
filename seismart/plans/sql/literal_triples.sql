WITH sites AS (SELECT *, 'http://example.org/weather/' || $iri_safe(site_name) AS subject FROM weather_sites
    WHERE site_name <> ''),
numbers AS (
    SELECT subject, trim(unnest([weather_data, lat, lon]), ' ') AS digits, unnest([
        'http://example.org/ont#reading', 'http://www.w3.org/2003/01/geo/wgs84_pos#lat',
            'http://www.w3.org/2003/01/geo/wgs84_pos#long'
    ]) AS predicate
    FROM sites
), unsigned AS (
    SELECT *, coalesce(nullif(ltrim(split_part(digits, '.', 1), '+-0'), ''), '0') || '.'
        || coalesce(nullif(rtrim(split_part(digits, '.', 2), '0'), ''), '0') AS size
    FROM numbers WHERE regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT subject, predicate, if(digits LIKE '-%' AND size <> '0.0', '-', '') || size AS object,
    'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, NULL AS lang
FROM unsigned
UNION
SELECT subject, 'http://example.org/ont#agency', trim(agency, ' '), NULL, 'pt' FROM sites WHERE trim(agency, ' ') <> ''
