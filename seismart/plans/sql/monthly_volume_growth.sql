-- uses: facts
WITH months AS (
    SELECT network, date_trunc('month', start_date)::DATE AS month_start,
        sum(coalesce(npts * 32, 0))::BIGINT AS size_sum
    FROM facts GROUP BY ALL
)
SELECT m.network, m.month_start, m.size_sum, sum(e.size_sum)::BIGINT AS size_to_date,
    m.size_sum / nullif(max(e.size_sum) FILTER (e.month_start + INTERVAL 1 MONTH = m.month_start), 0) AS month_ratio,
    m.size_sum / nullif(max(e.size_sum) FILTER (e.month_start + INTERVAL 12 MONTH = m.month_start), 0) AS year_ratio
FROM months AS m JOIN months AS e ON e.network = m.network AND e.month_start <= m.month_start
GROUP BY m.network, m.month_start, m.size_sum
