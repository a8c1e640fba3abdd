-- uses: labelled_facts
SELECT start_date, estado, npts, tipo_licenca, anonymise IS NOT FALSE AS anonymised,
    if(anonymised, NULL, f.filename) AS filename, if(anonymised, NULL, f.station) AS station,
    if(anonymised, NULL, f.latitude) AS latitude, if(anonymised, NULL, f.longitude) AS longitude
FROM labelled_facts AS f WHERE papel_requerido = 'leitor' AND status = 'ativo'
