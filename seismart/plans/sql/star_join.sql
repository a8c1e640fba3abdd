-- uses: wide_facts
SELECT * EXCLUDE (npts, delta, sampling_rate, calib),
    npts * 32 AS tamanho, npts AS numero_de_pontos, delta, sampling_rate AS taxa_de_amostragem, calib AS calibracao
FROM wide_facts
