-- uses: clean_recordings, periods
SELECT * FROM clean_recordings JOIN periods
    ON station = estacao AND network = sigla_da_rede AND start_date >= data_inicio
        AND (start_date <= data_fim OR ativa = 'Sim')
