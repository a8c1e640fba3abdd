-- uses: keyed_facts
SELECT *,
    if(row_index < total - 10, 'ativo', 'apagado') AS status,
    if(row_index < total - 50, 'Creative Commons BY 2.0 Brasil', 'MIT License') AS tipo_licenca,
    if(row_index < 12000, 'leitor', 'admin') AS papel_requerido,
    if(row_index BETWEEN 6000 AND 11999, 'sim', 'nao') AS anonimizacao_necessaria,
    CASE WHEN row_index < 6000 THEN TIMESTAMP '2025-08-10 23:59:59.995'
        WHEN row_index < 12000 THEN TIMESTAMP '2025-08-15 12:30:33.995'
        ELSE TIMESTAMP '2025-07-01 20:50:00.995' END AS tempo_coleta
FROM (SELECT *, row_number() OVER (ORDER BY record_id, registry_id) - 1 AS row_index, count(*) OVER () AS total
    FROM keyed_facts)
