-- Integer arrival and departure delay of every JSON-object record.
WITH checked AS (
    SELECT topic_partition, log_offset, ts, value,
           CASE WHEN json_valid(value) THEN value END AS v
    FROM stop_update_log
), objects AS (
    SELECT topic_partition, log_offset, ts, value,
           CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
    FROM checked
), records AS (
    SELECT topic_partition, log_offset, ts,
           CASE WHEN json_type(j, '$.stopId') = 'VARCHAR' THEN json_extract_string(j, '$.stopId') END AS stopId,
           CASE WHEN json_type(j, '$.arrival') = 'OBJECT' THEN json_extract(j, '$.arrival') END AS arrival,
           CASE WHEN json_type(j, '$.departure') = 'OBJECT' THEN json_extract(j, '$.departure') END AS departure
    FROM objects
    WHERE j IS NOT NULL
), delays AS (
    SELECT *,
           CASE WHEN arrival IS NULL THEN NULL
                WHEN coalesce(json_type(arrival, '$.delay'), 'NULL') = 'NULL' THEN 0
                WHEN json_type(arrival, '$.delay') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(arrival, '$.delay') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(arrival, '$.delay'), '-?[0-9]+'))
                THEN TRY_CAST(json_extract_string(arrival, '$.delay') AS INTEGER)
           END AS arrival_delay,
           CASE WHEN departure IS NULL THEN NULL
                WHEN coalesce(json_type(departure, '$.delay'), 'NULL') = 'NULL' THEN 0
                WHEN json_type(departure, '$.delay') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(departure, '$.delay') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(departure, '$.delay'), '-?[0-9]+'))
                THEN TRY_CAST(json_extract_string(departure, '$.delay') AS INTEGER)
           END AS departure_delay,
           to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start
    FROM records
)
SELECT topic_partition, log_offset, arrival_delay, departure_delay FROM delays
