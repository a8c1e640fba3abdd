-- uses: facts
SELECT *, sha256($instant_text(start_ts)) AS id_tempo_inicio_medicao,
    sha256($instant_text(end_ts)) AS id_tempo_fim_medicao,
    sha256(start_date::VARCHAR) AS id_data_inicio_medicao, sha256(end_date::VARCHAR) AS id_data_fim_medicao
FROM facts
