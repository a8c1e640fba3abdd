-- uses: valid_periods
SELECT a.registry_id AS first_id, b.registry_id AS second_id, estacao, sigla_da_rede,
    greatest(a.first_day, b.first_day) AS overlap_from,
        nullif(least(a.last_day, b.last_day), DATE 'infinity') AS overlap_to,
    (overlap_to - overlap_from + 1)::INT AS overlap_days
FROM valid_periods AS a JOIN valid_periods AS b USING (estacao, sigla_da_rede)
WHERE a.registry_id < b.registry_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
