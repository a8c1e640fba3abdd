-- uses: channel_stretches
SELECT network, station, channel, midnight::DATE AS utc_date,
    sum(epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since,
        midnight)))::BIGINT AS covered_micros,
    covered_micros / 86400000000 AS availability
FROM (SELECT *, unnest(range(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM channel_stretches
    WHERE depth > 0)
GROUP BY network, station, channel, utc_date
