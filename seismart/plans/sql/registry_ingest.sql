-- uses: periods
SELECT registry_id, estacao, rede, latitude, longitude, altitude, localidade, cidade, data_inicio, data_fim,
    len(list_filter([
        lat <> '???' AND latitude IS NULL, lon <> '???' AND longitude IS NULL, alt <> '???' AND altitude IS NULL,
        data_inicio_greg IS NOT NULL AND data_inicio IS NULL, data_fim_greg IS NOT NULL AND data_fim IS NULL
    ], lambda lost: lost))::INT AS unreadable_count
FROM periods
