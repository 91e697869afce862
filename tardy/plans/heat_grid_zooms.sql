-- Heat grid of the latest results at zoom levels 4 to 10.
WITH checked AS (
    SELECT frame_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS p
    FROM delay_frames
), lists AS (
    SELECT frame_id, received_at, json_extract(p, '$[*]') AS els
    FROM checked
    WHERE json_type(p) = 'ARRAY'
), items AS (
    SELECT frame_id, received_at, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS position
    FROM lists
), messages AS (
    SELECT frame_id, received_at, position,
           TRY_CAST(json_extract_string(el, '$.offset') AS BIGINT) AS "offset",
           CASE WHEN json_valid(json_extract_string(el, '$.message'))
                THEN json_extract_string(el, '$.message') END AS mv
    FROM items
    WHERE json_type(el) = 'OBJECT'
), results AS (
    SELECT frame_id, received_at, position, "offset",
           json_extract_string(mv, '$.stopId') AS stopId,
           json_extract_string(mv, '$.stop_name') AS stop_name,
           json_extract_string(mv, '$.stop_lat') AS stop_lat,
           json_extract_string(mv, '$.stop_lon') AS stop_lon,
           json_extract_string(mv, '$.location_type') AS location_type,
           json_extract_string(mv, '$.vehicle_type') AS vehicle_type,
           TRY_CAST(json_extract_string(mv, '$.avg_departure_delay') AS DOUBLE) AS avg_departure_delay,
           TRY_CAST(json_extract_string(mv, '$.avg_arrival_delay') AS DOUBLE) AS avg_arrival_delay,
           try_strptime(json_extract_string(mv, '$.window_start'), '%Y-%m-%d %H:%M:%S') AS window_start,
           try_strptime(json_extract_string(mv, '$.window_end'), '%Y-%m-%d %H:%M:%S') AS window_end
    FROM messages
    WHERE json_type(mv) = 'OBJECT'
), latest AS (
    SELECT * FROM results WHERE stopId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stopId
        ORDER BY window_start DESC NULLS LAST, "offset" ASC NULLS LAST, frame_id, position) = 1
), points AS (
    SELECT stopId,
           CASE WHEN regexp_full_match(stop_lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stop_lat AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(stop_lon, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stop_lon AS DOUBLE) END AS lon,
           coalesce(avg_arrival_delay, 0) + 1 AS weight
    FROM latest
), placed AS (
    SELECT * FROM points
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 85.05112878 AND lon BETWEEN -180 AND 180
), zooms AS (
    SELECT CAST(z AS INTEGER) AS zoom, 256 * pow(2, z) / 16 AS n FROM range(4, 11) t(z)
), cells AS (
    SELECT zoom, CAST(floor((lon + 180) / 360 * n) AS INTEGER) AS cell_x,
           CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * n) AS INTEGER) AS cell_y,
           weight
    FROM placed, zooms
)
SELECT zoom, cell_x, cell_y, count(*) AS n_stops, sum(weight) AS weight
FROM cells GROUP BY zoom, cell_x, cell_y
