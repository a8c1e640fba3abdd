-- uses: periods
SELECT registry_id, estacao, sigla_da_rede, data_inicio AS first_day,
    if(ativa = 'Sim', DATE 'infinity', data_fim) AS last_day
FROM periods WHERE first_day <= last_day
