-- uses: valid_periods
WITH stays AS (
    SELECT v.*, sensor, sn_sensor FROM valid_periods AS v JOIN station_registry USING (registry_id)
    WHERE sensor NOT IN ('', '???') AND sn_sensor NOT IN ('', '???')
        AND v.estacao IS NOT NULL AND v.sigla_da_rede IS NOT NULL
), counted AS (
    SELECT sensor, sn_sensor, since,
        count(DISTINCT [estacao, sigla_da_rede]) FILTER (since BETWEEN first_day AND last_day) AS station_count
    FROM (SELECT DISTINCT sensor, sn_sensor, unnest([first_day, last_day + 1]) AS since FROM stays)
    JOIN stays USING (sensor, sn_sensor)
    WHERE isfinite(since) GROUP BY ALL
), changes AS (
    FROM counted
    QUALIFY station_count IS DISTINCT FROM lag(station_count) OVER (PARTITION BY sensor, sn_sensor ORDER BY since)
)
SELECT sensor, sn_sensor AS num_serie_sensor, since AS first_day,
    lead(since) OVER (PARTITION BY sensor, sn_sensor ORDER BY since) - 1 AS last_day, station_count
FROM changes QUALIFY station_count > 1
