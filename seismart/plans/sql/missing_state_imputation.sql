-- uses: periods
WITH located AS (SELECT registry_id, estado, latitude, longitude FROM periods
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
pairs AS (
    SELECT r.registry_id, d.registry_id AS donor_id, d.estado,
        sin(radians(d.latitude - r.latitude) / 2) ** 2
            + cos(radians(r.latitude)) * cos(radians(d.latitude))
                * sin(radians(d.longitude - r.longitude) / 2) ** 2 AS haversine
    FROM located AS r LEFT JOIN located AS d ON d.estado IS NOT NULL WHERE r.estado IS NULL
)
SELECT registry_id, donor_id, estado, 2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY (distance_km * 1e9)::BIGINT, donor_id) = 1
