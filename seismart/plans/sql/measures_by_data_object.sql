-- uses: facts, dim_data_object
SELECT id_objeto_dados, file_format, channel, measures.*
FROM (SELECT filename AS id_objeto_dados, $measures() AS measures FROM facts GROUP BY filename)
LEFT JOIN dim_data_object USING (id_objeto_dados)
