-- uses: clean_recordings
SELECT time_role, moment AS "timestamp", hour(moment)::INT AS hora, minute(moment)::INT AS minuto,
    second(moment)::INT AS segundo, sha256($instant_text(moment)) AS id_tempo
FROM (SELECT 'start' AS time_role, start_ts AS moment FROM clean_recordings UNION SELECT 'end', end_ts
    FROM clean_recordings)
