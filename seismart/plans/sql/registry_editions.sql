-- uses: registry_merge
WITH sheets AS (
    SELECT false AS revised, * FROM station_registry
    UNION ALL BY NAME
    SELECT true AS revised, * EXCLUDE (revision_id) FROM registry_merge
), cleaned AS (
    SELECT * EXCLUDE (localidade), nome_da_rede AS rede, 'Brasil' AS pais,
        $coordinate(lat) AS latitude, $coordinate(lon) AS longitude, $coordinate(alt) AS altitude,
        $compact_date(data_inicio_greg) AS data_inicio, $compact_date(data_fim_greg) AS data_fim,
        if(contains(s.localidade, ','), $stripped(split_part(s.localidade, ',', 1)), NULL) AS localidade,
        if(contains(s.localidade, ','), $stripped(regexp_replace(s.localidade, '^[^,]*,', '')), s.localidade) AS cidade
    FROM sheets AS s
), spelled AS (
    SELECT *,
        concat(estacao, '|', rede, '|', $float_text(latitude), '|', $float_text(longitude), '|',
            $float_text(altitude)) AS provider_text,
        concat(provider_text, '|', data_inicio, '|', data_fim) AS configuration_text
    FROM cleaned
)
SELECT *, sha256(nullif(provider_text, '||||')) AS id_provedor,
    sha256(nullif(configuration_text, '||||||')) AS id_configuracao
FROM spelled
