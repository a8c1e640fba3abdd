-- uses: label_members, fact_measurement
SELECT table_name, member, sha256(member) AS member_key, count(used) AS fact_count
FROM label_members
LEFT JOIN (SELECT unnest([id_status, id_licenca, id_permissoes, id_data_coleta, id_tempo_coleta]) AS used
    FROM fact_measurement)
    ON used = sha256(member)
GROUP BY table_name, member
