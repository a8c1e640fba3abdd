-- uses: usable_notices
WITH days AS (SELECT filename, update_date, arg_max(status, update_id) AS status FROM usable_notices
    GROUP BY filename, update_date),
changes AS (SELECT * FROM days QUALIFY lag(status)
    OVER (PARTITION BY filename ORDER BY update_date) IS DISTINCT FROM status)
SELECT filename, update_date AS valid_from,
    lead(update_date) OVER (PARTITION BY filename ORDER BY update_date) AS valid_to, status
FROM changes
