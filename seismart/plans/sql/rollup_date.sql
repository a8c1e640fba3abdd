-- uses: facts
SELECT level_name, ano, mes, dia, measures.* FROM (
    SELECT ['day', 'month', 'year', 'all'][1 + bit_count(grouping(ano, mes, dia))] AS level_name, ano, mes, dia,
        $measures() AS measures
    FROM (SELECT *, year(start_date)::INT AS ano, month(start_date)::INT AS mes, day(start_date)::INT AS dia FROM facts)
    GROUP BY ROLLUP (ano, mes, dia) HAVING count(*) > 0
)
