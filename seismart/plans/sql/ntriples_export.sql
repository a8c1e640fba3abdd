-- uses: graph_terms
SELECT DISTINCT graph_name, concat_ws(' ', subject_term, predicate_term, object_term, '.') AS line FROM graph_terms
