regexp_replace(regexp_replace(regexp_replace($value,
    '^rdf:', 'http://www.w3.org/1999/02/22-rdf-syntax-ns#'),
    '^xsd:', 'http://www.w3.org/2001/XMLSchema#'),
    '^ex:', 'http://example.org/ont#')
