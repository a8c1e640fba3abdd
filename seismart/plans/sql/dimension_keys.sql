SELECT * FROM (VALUES
    ('dim_Provedor', 'id_provedor'), ('dim_Configuracao', 'id_configuracao'),
    ('dim_DataInicioMedicao', 'id_data_inicio_medicao'), ('dim_DataFimMedicao', 'id_data_fim_medicao'),
    ('dim_TempoInicioMedicao', 'id_tempo_inicio_medicao'), ('dim_TempoFimMedicao', 'id_tempo_fim_medicao'),
    ('dim_DataColeta', 'id_data_coleta'), ('dim_TempoColeta', 'id_tempo_coleta'),
    ('dim_Status', 'id_status'), ('dim_Licenca', 'id_licenca'), ('dim_Permissoes', 'id_permissoes')
) AS names(table_name, column_name)
