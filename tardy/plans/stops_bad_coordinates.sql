-- Registry rows whose coordinates cannot be drawn on the web map.
WITH c AS (
    SELECT stop_id, stop_lat, stop_lon,
           CASE WHEN regexp_full_match(stop_lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stop_lat AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(stop_lon, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stop_lon AS DOUBLE) END AS lon
    FROM transit_stops
    WHERE NOT (stop_id = 'stop_id' AND stop_name IS NOT DISTINCT FROM 'stop_name')
), p AS (
    SELECT stop_id, stop_lat, stop_lon,
           CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR stop_lat = '' OR stop_lon = '' THEN 'missing'
                WHEN lat IS NULL OR lon IS NULL THEN 'unparsable'
                WHEN abs(lat) > 85.05112878 OR lon < -180 OR lon > 180 THEN 'off_map'
           END AS problem
    FROM c
)
SELECT * FROM p WHERE problem IS NOT NULL
