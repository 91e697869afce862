-- Update-log rows repeated with the same event time and payload text.
SELECT ts, value, count(*) AS n_copies,
       min({'p': topic_partition, 'o': log_offset}).p AS first_partition,
       min({'p': topic_partition, 'o': log_offset}).o AS first_offset
FROM stop_update_log
GROUP BY ts, value
HAVING count(*) >= 2
