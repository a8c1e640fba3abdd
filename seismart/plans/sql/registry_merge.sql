WITH deciding AS (
    SELECT * FROM registry_revisions WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM station_registry ANTI JOIN deciding USING (registry_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind) FROM deciding WHERE change_kind = 'upsert'
