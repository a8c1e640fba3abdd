-- uses: dim_measurement_date, dim_measurement_time
SELECT if(time_role = 'start', 'dim_DataInicioMedicao', 'dim_DataFimMedicao') AS table_name, id_data AS member_key,
    data AS member_date, NULL::TIMESTAMP AS member_ts
FROM dim_measurement_date WHERE id_data IS NOT NULL
UNION ALL
SELECT if(time_role = 'start', 'dim_TempoInicioMedicao', 'dim_TempoFimMedicao'), id_tempo, NULL, "timestamp"
FROM dim_measurement_time WHERE id_tempo IS NOT NULL
