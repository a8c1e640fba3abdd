-- uses: clean_recordings
SELECT network, start_date, count(*) AS record_count, sum(npts)::BIGINT AS points_sum,
    sum(npts * 32)::BIGINT AS size_sum,
    avg(sampling_rate) FILTER (isfinite(sampling_rate)) AS rate_avg
FROM (SELECT DISTINCT * FROM clean_recordings WHERE start_ts IS NOT NULL) GROUP BY ALL
