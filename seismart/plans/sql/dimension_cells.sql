-- uses: dim_provider, dim_configuration, dim_measurement_date, dim_measurement_time
WITH providers AS (SELECT 'dim_Provedor' AS table_name, COLUMNS(*)::VARCHAR FROM dim_provider),
configurations AS (SELECT 'dim_Configuracao' AS table_name, COLUMNS(*)::VARCHAR FROM dim_configuration),
dates AS (
    SELECT if(time_role = 'start', 'dim_DataInicioMedicao', 'dim_DataFimMedicao') AS table_name,
        COLUMNS(* EXCLUDE (time_role))::VARCHAR
    FROM dim_measurement_date
), times AS (
    SELECT if(time_role = 'start', 'dim_TempoInicioMedicao', 'dim_TempoFimMedicao') AS table_name,
        COLUMNS(* EXCLUDE (time_role))::VARCHAR
    FROM dim_measurement_time
), cells AS (
    FROM providers UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM configurations UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM dates UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM times UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, cell,
    CASE WHEN name NOT IN ('id_data', 'id_tempo') THEN name
        WHEN table_name LIKE '%Inicio%' THEN name || '_inicio_medicao'
        ELSE name || '_fim_medicao' END AS column_name
FROM cells
