{'fact_count': count(*),
 'size_sum': sum(npts * 32)::BIGINT,
 'points_sum': sum(npts)::BIGINT,
 'delta_avg': avg(delta) FILTER (isfinite(delta)),
 'rate_avg': avg(sampling_rate) FILTER (isfinite(sampling_rate)),
 'calib_avg': avg(calib) FILTER (isfinite(calib))}
