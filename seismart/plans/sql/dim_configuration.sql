-- uses: periods
SELECT DISTINCT estacao, rede, sensor, tipo_bb_sp AS tipo_resposta_sensor, sn_sensor AS num_serie_sensor, das,
    sn_das AS num_serie_das, data_inicio, data_fim, ativa, id_configuracao, id_provedor
FROM periods
