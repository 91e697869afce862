-- The ten stops with the greatest latest arrival delay.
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
), ranked AS (
    SELECT *, round(abs(coalesce(avg_arrival_delay, 0))) AS s,
           row_number() OVER (ORDER BY coalesce(avg_arrival_delay, 0) DESC, stopId ASC) AS rank
    FROM latest
)
SELECT CAST(rank AS INTEGER) AS rank, stopId, stop_name, avg_arrival_delay,
       CASE WHEN s <= 44 THEN 'a few seconds'
            WHEN s <= 89 THEN 'a minute'
            WHEN round(s / 60) <= 44 THEN CAST(CAST(round(s / 60) AS BIGINT) AS VARCHAR) || ' minutes'
            WHEN round(s / 60) <= 89 OR round(s / 3600) = 1 THEN 'an hour'
            WHEN round(s / 3600) <= 21 THEN CAST(CAST(round(s / 3600) AS BIGINT) AS VARCHAR) || ' hours'
            WHEN round(s / 3600) <= 35 OR round(s / 86400) = 1 THEN 'a day'
            ELSE CAST(CAST(round(s / 86400) AS BIGINT) AS VARCHAR) || ' days' END AS delay_text,
       CASE vehicle_type WHEN '0' THEN 'Tram' WHEN '1' THEN 'Subway/metro' WHEN '2' THEN 'Rail'
                 WHEN '3' THEN 'Bus' WHEN '4' THEN 'Ferry' ELSE 'Unknown' END AS vehicle
FROM ranked WHERE rank <= 10
