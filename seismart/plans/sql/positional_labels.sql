-- uses: numbered_facts
SELECT row_index, record_id, registry_id, status, tipo_licenca, papel_requerido, anonimizacao_necessaria,
    tempo_coleta::DATE AS data_coleta, tempo_coleta
FROM numbered_facts
