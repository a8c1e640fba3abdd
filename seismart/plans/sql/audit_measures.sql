-- uses: clean_recordings
SELECT DISTINCT * FROM (
    SELECT record_id, unnest([
        if(npts IS NULL OR npts <= 0, 'no_samples', NULL),
        if(sampling_rate IS NULL OR NOT isfinite(sampling_rate) OR sampling_rate <= 0, 'no_rate', NULL),
        if(isfinite(delta) AND isfinite(sampling_rate) AND abs(delta * sampling_rate - 1) > 0.000001, 'delta_mismatch',
            NULL),
        if(end_ts < start_ts, 'ends_before_start', NULL),
        if(isfinite(sampling_rate)
            AND abs((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 * sampling_rate - (npts - 1)) > 1.5,
            'length_mismatch', NULL)
    ]) AS problem, filename
    FROM clean_recordings
)
WHERE problem IS NOT NULL
