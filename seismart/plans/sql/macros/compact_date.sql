CASE WHEN $value BETWEEN 10000000 AND 99999999
    THEN try_cast(printf('%04d-%02d-%02d', $value // 10000, $value // 100 % 100, $value % 100) AS DATE) END
