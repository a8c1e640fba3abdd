-- uses: facts, dim_provider, dim_configuration
WITH providers AS (
    SELECT * FROM dim_provider
    QUALIFY row_number() OVER (PARTITION BY id_provedor ORDER BY pais, estado, cidade, localidade, estacao, rede,
        latitude) = 1
), configurations AS (
    SELECT * FROM dim_configuration
    QUALIFY row_number() OVER (PARTITION BY id_configuracao ORDER BY sensor, tipo_resposta_sensor, das) = 1
)
SELECT f.filename AS id_objeto_dados, f.id_provedor, f.id_configuracao, start_date, start_ts, end_ts,
    p.pais, p.estado, p.cidade, p.localidade, p.estacao, p.rede, p.latitude, c.sensor, c.tipo_resposta_sensor, c.das,
    npts, delta, sampling_rate, calib
FROM facts AS f
LEFT JOIN providers AS p ON p.id_provedor = f.id_provedor
LEFT JOIN configurations AS c ON c.id_configuracao = f.id_configuracao
