-- uses: periods
SELECT DISTINCT estado, localidade, cidade, estacao, rede, latitude, longitude, altitude, pais, id_provedor FROM periods
