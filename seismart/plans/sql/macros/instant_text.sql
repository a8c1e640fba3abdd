replace(strftime($value, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '+00:00'
