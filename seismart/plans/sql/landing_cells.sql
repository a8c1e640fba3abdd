WITH lines AS (
    SELECT file_path, list_filter(
        list_transform(regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])*\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS records
    FROM metadata_files
), split AS (
    SELECT file_path, list_transform(records, lambda record: list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))) AS records
    FROM lines
), records AS (
    SELECT file_path, list_transform(records[1], lambda name: lower(trim(name, ' '))) AS header,
        unnest(records) AS fields, unnest(range(len(records))) AS record
    FROM split
)
SELECT file_path, record, column_name, nullif(fields[list_position(header, column_name)], '') AS cell
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records WHERE len(fields) = len(header))
