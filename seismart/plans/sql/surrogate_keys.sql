-- uses: keyed_facts
SELECT record_id, registry_id, id_tempo_inicio_medicao, id_tempo_fim_medicao, id_data_inicio_medicao,
    id_data_fim_medicao,
    id_provedor, id_configuracao
FROM keyed_facts
