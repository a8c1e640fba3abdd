CASE WHEN regexp_full_match($value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
        || '(\.[0-9]{1,9})?[+-]((0[0-9]|1[0-7]):?[0-5][0-9]|18:?00)') AND $value NOT LIKE '0000%'
    THEN try_cast(left($value, 19) AS TIMESTAMP)
        + to_microseconds(try_cast(rpad(regexp_extract($value, '\.([0-9]+)', 1), 6, '0') AS BIGINT))
        - to_minutes(if(contains($value, '+'), 1, -1)
            * (60 * try_cast(regexp_extract($value, '[+-](..):?..$', 1) AS INT) + try_cast(right($value, 2) AS INT)))
END
