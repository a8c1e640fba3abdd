CASE WHEN NOT isfinite($value) THEN NULL
    WHEN $value = 0 THEN '0.0'
    WHEN $value::VARCHAR NOT LIKE '%e%' THEN $value::VARCHAR
    ELSE if($value < 0, '-', '') || list_transform(
        [{'digits': regexp_replace(abs($value)::VARCHAR, '\.|e.*', '', 'g'),
          'power': try_cast(split_part($value::VARCHAR, 'e', 2) AS INT)}],
        lambda n: if(n.power < 0, '0.' || repeat('0', -n.power - 1) || n.digits,
            rpad(n.digits, n.power + 1, '0') || '.0'))[1]
END
