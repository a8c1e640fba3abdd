SELECT if(starts_with(subj, '_:'), '_:' || graph_name || '.' || subj[3:], subj) AS subject, pred AS predicate,
    if(obj_kind = 'bnode' AND starts_with(obj, '_:'), '_:' || graph_name || '.' || obj[3:], obj) AS object,
    obj_kind AS object_kind, datatype, lang, count(DISTINCT graph_name) AS graph_count
FROM graph_triples GROUP BY ALL
