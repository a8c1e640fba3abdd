-- uses: wide_facts
SELECT * EXCLUDE (measures), measures.* FROM (
    SELECT id_configuracao, sensor, tipo_resposta_sensor, das, min(start_ts) AS first_start,
        max(start_ts) AS last_start,
        $measures() AS measures
    FROM wide_facts GROUP BY ALL
)
