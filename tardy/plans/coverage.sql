-- Number of stops with a latest result and the oldest such window.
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
)
SELECT count(*) AS n_stops, min(window_start) AS oldest_window_start,
       min(window_end) FILTER (WHERE window_start = (SELECT min(window_start) FROM latest)) AS oldest_window_end
FROM latest
