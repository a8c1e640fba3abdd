-- uses: clean_recordings, registry_editions
WITH pairs AS (
    SELECT DISTINCT revised, record_id, registry_id, id_provedor, id_configuracao
    FROM clean_recordings JOIN registry_editions
        ON station = estacao AND network = sigla_da_rede AND start_date >= data_inicio
            AND (start_date <= data_fim OR ativa = 'Sim')
)
SELECT record_id, registry_id,
    CASE WHEN o.revised IS NULL THEN 'added' WHEN n.revised IS NULL THEN 'removed' ELSE 'rekeyed' END AS change_kind,
    o.id_provedor AS old_provedor, o.id_configuracao AS old_configuracao,
    n.id_provedor AS new_provedor, n.id_configuracao AS new_configuracao
FROM (FROM pairs WHERE NOT revised) AS o FULL JOIN (FROM pairs WHERE revised) AS n USING (record_id, registry_id)
WHERE change_kind <> 'rekeyed' OR old_provedor IS DISTINCT FROM new_provedor
    OR old_configuracao IS DISTINCT FROM new_configuracao
