-- uses: facts
SELECT level_name, hora, minuto, segundo, measures.* FROM (
    SELECT ['second', 'minute', 'hour', 'all'][1 + bit_count(grouping(hora, minuto, segundo))] AS level_name,
        hora, minuto, segundo, $measures() AS measures
    FROM (SELECT *, hour(start_ts)::INT AS hora, minute(start_ts)::INT AS minuto, second(start_ts)::INT AS segundo
        FROM facts)
    GROUP BY ROLLUP (hora, minuto, segundo) HAVING count(*) > 0
)
