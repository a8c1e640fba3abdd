-- uses: wide_facts
SELECT * EXCLUDE (measures), measures.* FROM (
    SELECT ['month', 'year', 'all'][1 + bit_count(grouping(ano, mes))] AS date_level,
        ['city', 'state', 'all'][1 + bit_count(grouping(estado, cidade))] AS place_level,
        ['type', 'all'][1 + grouping(tipo_resposta_sensor)] AS type_level,
        ano, mes, estado, cidade, tipo_resposta_sensor, $measures() AS measures
    FROM (SELECT *, year(start_date)::INT AS ano, month(start_date)::INT AS mes FROM wide_facts)
    GROUP BY ROLLUP (ano, mes), ROLLUP (estado, cidade), ROLLUP (tipo_resposta_sensor) HAVING count(*) > 0
)
