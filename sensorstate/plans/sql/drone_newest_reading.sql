-- Each drone's single newest reading, NULLs included.
SELECT sensorID,
  arg_max_null(latitude, (appended_at, _partition, _offset)) AS latitude,
  arg_max_null(longitude, (appended_at, _partition, _offset)) AS longitude,
  arg_max_null(altitude, (appended_at, _partition, _offset)) AS altitude,
  arg_max_null(battery_pct, (appended_at, _partition, _offset)) AS battery_pct,
  arg_max_null(sent_at, (appended_at, _partition, _offset)) AS sent_at
FROM drone_locations
WHERE sensorID IS NOT NULL
GROUP BY sensorID
