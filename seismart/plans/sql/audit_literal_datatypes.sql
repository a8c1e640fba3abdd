SELECT pred AS predicate, datatype, count(*) AS literal_count, count(*) FILTER (NOT fits) AS invalid_count,
    min(obj) FILTER (NOT fits) AS first_invalid
FROM (
    SELECT *, CASE datatype
        WHEN 'xsd:integer' THEN regexp_full_match(obj, '[+-]?[0-9]+')
        WHEN 'xsd:decimal' THEN regexp_full_match(obj, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        WHEN 'xsd:boolean' THEN obj IN ('true', 'false', '1', '0')
        WHEN 'xsd:date' THEN $iso_date(obj) IS NOT NULL
        WHEN 'xsd:dateTime' THEN $iso_date(obj[:10]) IS NOT NULL AND regexp_full_match(obj[11:],
            'T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?')
        ELSE true END AS fits
    FROM graph_triples WHERE obj_kind = 'literal' AND datatype IS NOT NULL
)
GROUP BY ALL
