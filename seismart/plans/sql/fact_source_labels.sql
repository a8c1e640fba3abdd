-- uses: labelled_facts
SELECT record_id, registry_id, tempo_coleta, data_coleta, tipo_licenca, link_acesso, papel_requerido, anonymise, status
FROM labelled_facts LEFT JOIN licences ON tipo = tipo_licenca
