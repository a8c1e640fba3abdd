-- uses: wide_facts
SELECT estado, mes, hora, measures.* FROM (
    SELECT estado, month(start_date)::INT AS mes, hour(start_ts)::INT AS hora, $measures() AS measures
    FROM wide_facts WHERE year(start_date) = 2024 AND tipo_resposta_sensor = 'BB' AND latitude < -5 GROUP BY ALL
)
