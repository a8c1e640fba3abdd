-- uses: numbered_facts
SELECT id_tempo_inicio_medicao, id_tempo_fim_medicao, id_data_inicio_medicao, id_data_fim_medicao, id_provedor,
    id_configuracao,
    sha256(status) AS id_status, sha256(tipo_licenca) AS id_licenca,
    sha256(papel_requerido || '|' || anonimizacao_necessaria) AS id_permissoes,
    sha256(tempo_coleta::DATE::VARCHAR) AS id_data_coleta, sha256($instant_text(tempo_coleta)) AS id_tempo_coleta,
    npts * 32 AS tamanho, npts AS numero_de_pontos, delta, sampling_rate AS taxa_de_amostragem, calib AS calibracao,
    filename AS id_objeto_dados
FROM numbered_facts
