WITH RECURSIVE listed AS (
    SELECT estacao, sigla_da_rede, min(registry_id) OVER (PARTITION BY estacao, sigla_da_rede) AS station,
        if(sensor NOT IN ('', '???') AND sn_sensor NOT IN ('', '???'), [sensor, sn_sensor], NULL) AS instrument
    FROM station_registry WHERE estacao IS NOT NULL AND sigla_da_rede IS NOT NULL
), links AS (SELECT DISTINCT a.station AS here, b.station AS there
FROM listed AS a JOIN listed AS b USING (instrument)),
connected(station, origin) AS (
    SELECT DISTINCT station, station FROM listed
    UNION
    SELECT there, origin FROM connected JOIN links ON here = station WHERE there > origin
), pooled AS (FROM listed JOIN (SELECT station, min(origin) AS pool_id FROM connected GROUP BY station) USING (station))
SELECT DISTINCT estacao, sigla_da_rede, pool_id, station_count, instrument_count
FROM pooled JOIN (
    SELECT pool_id, count(DISTINCT station) AS station_count, count(DISTINCT instrument) AS instrument_count FROM pooled
    GROUP BY pool_id
) USING (pool_id)
