'<' || regexp_replace(regexp_replace(
    array_to_string(list_transform(regexp_extract_all($value, '(?s).'),
        lambda c: if(unicode(c) <= 32 OR contains('<>"{}|^`\', c), '%' || hex(c), c)), ''),
    '^rdf:', 'http://www.w3.org/1999/02/22-rdf-syntax-ns#'),
    '^xsd:', 'http://www.w3.org/2001/XMLSchema#') || '>'
