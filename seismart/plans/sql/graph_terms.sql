SELECT DISTINCT graph_name, if(starts_with(subj, '_:'), subj, $iri_term(subj)) AS subject_term,
    $iri_term(pred) AS predicate_term,
    CASE obj_kind WHEN 'bnode' THEN obj WHEN 'iri' THEN $iri_term(obj)
        ELSE '"' || replace(replace(replace(replace(obj, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
            || CASE WHEN lang IS NOT NULL THEN '@' || lang WHEN datatype IS NOT NULL THEN '^^' || $iri_term(datatype)
                ELSE '' END
    END AS object_term
FROM graph_triples
