-- uses: clean_recordings
SELECT record_id, filename, start_ts, end_ts, start_date, end_date, npts * 32 AS tamanho,
    (starttime IS NOT NULL AND start_ts IS NULL)::INT + (endtime IS NOT NULL
        AND end_ts IS NULL)::INT AS unreadable_count
FROM clean_recordings
