-- uses: clean_recordings
SELECT filename, start_ts, record_id, harvest_id, end_ts, npts,
    count(DISTINCT record_id) OVER (PARTITION BY filename, start_ts) AS version_count
FROM clean_recordings WHERE filename IS NOT NULL AND start_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filename, start_ts ORDER BY record_id DESC) = 1
