SELECT *, $instant(starttime) AS start_ts, $instant(endtime) AS end_ts, start_ts::DATE AS start_date,
    end_ts::DATE AS end_date
FROM recordings
