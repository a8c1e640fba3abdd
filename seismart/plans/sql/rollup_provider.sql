-- uses: wide_facts
SELECT * EXCLUDE (measures), measures.* FROM (
    SELECT ['station', 'locality', 'city', 'state', 'country']
            [1 + bit_count(grouping(estado, cidade, localidade, id_provedor))] AS level_name,
        pais, estado, cidade, localidade, id_provedor, $measures() AS measures
    FROM wide_facts GROUP BY pais, ROLLUP (estado, cidade, localidade, id_provedor)
)
