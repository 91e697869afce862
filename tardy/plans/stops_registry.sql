-- The registry without its header line, empty text as NULL.
SELECT nullif(stop_id, '') AS stop_id, nullif(stop_name, '') AS stop_name,
       nullif(stop_lat, '') AS stop_lat, nullif(stop_lon, '') AS stop_lon,
       nullif(stop_desc, '') AS stop_desc, nullif(location_type, '') AS location_type,
       nullif(parent_station, '') AS parent_station,
       nullif(wheelchair_boarding, '') AS wheelchair_boarding,
       nullif(stop_timezone, '') AS stop_timezone, nullif(vehicle_type, '') AS vehicle_type,
       nullif(platform_code, '') AS platform_code
FROM transit_stops
WHERE NOT (stop_id = 'stop_id' AND stop_name IS NOT DISTINCT FROM 'stop_name')
