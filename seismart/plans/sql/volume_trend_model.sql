-- uses: clean_harvests
WITH points AS (
    SELECT network, data_coleta, data_coleta - max(data_coleta) OVER (PARTITION BY network) AS days,
        (sum(sum(coalesce(npts * 32, 0))) OVER (PARTITION BY network ORDER BY data_coleta))::BIGINT AS total
    FROM (SELECT DISTINCT record_id, harvest_id, network, npts FROM recordings WHERE network IS NOT NULL)
    JOIN clean_harvests USING (harvest_id)
    GROUP BY network, data_coleta
)
SELECT network, count(*) AS point_count, max(data_coleta) AS last_date, arg_max(total, days) AS size_now,
    if(point_count > 1, regr_slope(total, days), NULL) AS size_per_day,
    regr_intercept(total, days) + 365 * size_per_day AS size_forecast
FROM points GROUP BY network
