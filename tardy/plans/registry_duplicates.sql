-- Stop ids with several registry rows and their distinct variants.
SELECT stop_id, count(*) AS n_rows,
       count(DISTINCT {'a': stop_id, 'b': stop_name, 'c': stop_lat, 'd': stop_lon, 'e': stop_desc,
                       'f': location_type, 'g': parent_station, 'h': wheelchair_boarding,
                       'i': stop_timezone, 'j': vehicle_type, 'k': platform_code}) AS n_variants
FROM transit_stops
WHERE NOT (stop_id = 'stop_id' AND stop_name IS NOT DISTINCT FROM 'stop_name')
GROUP BY stop_id
HAVING count(*) >= 2
