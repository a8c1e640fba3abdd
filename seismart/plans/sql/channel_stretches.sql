-- uses: clean_recordings
-- The stretches between a channel's starts and ends, each with the number of recordings that cover it.
WITH steps AS (
    SELECT network, station, channel, unnest([start_ts, end_ts]) AS moment, unnest([1, -1]) AS step
    FROM clean_recordings
    WHERE network IS NOT NULL AND station IS NOT NULL AND channel IS NOT NULL AND end_ts > start_ts
)
SELECT network, station, channel, moment AS since, lead(moment) OVER channel_order AS until,
    sum(sum(step)) OVER channel_order AS depth
FROM steps GROUP BY network, station, channel, moment
WINDOW channel_order AS (PARTITION BY network, station, channel ORDER BY moment)
