-- uses: clean_recordings, valid_periods
SELECT network, station, gap_from, gap_to, count(DISTINCT start_date) AS recorded_days, count(*) AS lost_records,
    sum(coalesce(npts, 0))::BIGINT AS lost_points
FROM (
    SELECT network, station, start_date, npts,
        max(last_day) FILTER (last_day < start_date) + 1 AS gap_from,
        min(first_day) FILTER (first_day > start_date) - 1 AS gap_to
    FROM clean_recordings AS r LEFT JOIN valid_periods ON station = estacao AND network = sigla_da_rede
    WHERE start_date IS NOT NULL
        AND EXISTS (FROM station_registry AS s WHERE s.estacao = r.station AND s.sigla_da_rede = r.network)
    GROUP BY record_id, network, station, start_date, npts
    HAVING count(*) FILTER (start_date BETWEEN first_day AND last_day) = 0
)
GROUP BY network, station, gap_from, gap_to
