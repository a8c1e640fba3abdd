-- uses: channel_stretches
SELECT network, station, channel, since AS gap_start, until AS gap_end, epoch_us(until) - epoch_us(since) AS gap_micros
FROM channel_stretches WHERE depth = 0 AND gap_micros > 2000000
