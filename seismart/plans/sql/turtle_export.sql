-- uses: graph_terms
SELECT * REPLACE (if(predicate_term = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>', 'a',
    predicate_term) AS predicate_term),
    count(*) OVER (PARTITION BY graph_name, subject_term) AS block_size
FROM graph_terms
