-- uses: labelled_facts
SELECT * EXCLUDE (measures), measures.* FROM (
    SELECT CASE WHEN grouping(status) = 0 THEN 'status' WHEN grouping(tipo_licenca) = 0 THEN 'licence'
        ELSE 'permissions' END AS dimension_name,
        status, tipo_licenca, papel_requerido, anonymise, $measures() AS measures
    FROM labelled_facts GROUP BY GROUPING SETS ((status), (tipo_licenca), (papel_requerido, anonymise))
)
