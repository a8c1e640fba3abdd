CASE WHEN regexp_full_match($value, '[A-Za-z0-9._~-]*') THEN $value
    ELSE array_to_string(list_transform(regexp_extract_all($value, '(?s).'), lambda c: CASE
        WHEN regexp_full_match(c, '[A-Za-z0-9._~-]')
            OR unicode(c) BETWEEN 160 AND 55295 OR unicode(c) BETWEEN 63744 AND 64975 OR unicode(c) BETWEEN 65008
                AND 65519
            OR (unicode(c) BETWEEN 65536 AND 917503 AND unicode(c) % 65536 < 65534) OR unicode(c) BETWEEN 921600
                AND 983037
        THEN c ELSE regexp_replace(hex(c), '(..)', '%\1', 'g') END), '')
END
