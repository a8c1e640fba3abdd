SELECT harvest_id, make_timestamp(epoch_us(collected_at)) AS tempo_coleta, tempo_coleta::DATE AS data_coleta,
    tipo_licenca, papel_requerido,
    CASE lower(trim(anonimizacao_necessaria, ' ')) WHEN 'sim' THEN true WHEN 'nao' THEN false
        WHEN 'não' THEN false END AS anonymise
FROM harvests
