-- uses: keyed_facts
SELECT DISTINCT record_id, registry_id, id_tempo_inicio_medicao, id_tempo_fim_medicao, id_data_inicio_medicao,
    id_data_fim_medicao,
    id_provedor, id_configuracao, npts * 32 AS tamanho, npts AS numero_de_pontos, delta,
        sampling_rate AS taxa_de_amostragem,
    calib AS calibracao, filename AS id_objeto_dados
FROM keyed_facts
