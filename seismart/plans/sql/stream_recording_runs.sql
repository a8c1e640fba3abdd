-- uses: clean_recordings
WITH spans AS (
    SELECT network, station, start_ts, max(end_ts) AS end_ts, count(DISTINCT record_id) AS records
    FROM clean_recordings AS r
    WHERE network IS NOT NULL AND station IS NOT NULL AND r.end_ts >= start_ts GROUP BY network, station, start_ts
), marked AS (
    SELECT *, start_ts >= INTERVAL 10 MINUTE
        + max(end_ts) OVER (PARTITION BY network,
            station ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM spans
)
SELECT network, station, min(start_ts) AS run_start, max(end_ts) AS run_end, sum(records)::BIGINT AS record_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY network, station ORDER BY start_ts) AS run FROM marked)
GROUP BY network, station, run
