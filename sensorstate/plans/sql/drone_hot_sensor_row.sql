-- The current row of drone 'drn-00000000'.
SELECT sensorID,
  arg_max(latitude, (appended_at, _partition, _offset)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
  arg_max(longitude, (appended_at, _partition, _offset)) FILTER (WHERE longitude IS NOT NULL) AS longitude,
  arg_max(altitude, (appended_at, _partition, _offset)) FILTER (WHERE altitude IS NOT NULL) AS altitude,
  arg_max(battery_pct, (appended_at, _partition, _offset)) FILTER (WHERE battery_pct IS NOT NULL) AS battery_pct,
  arg_max(sent_at, (appended_at, _partition, _offset)) FILTER (WHERE sent_at IS NOT NULL) AS sent_at
FROM drone_locations
WHERE sensorID = 'drn-00000000'
GROUP BY sensorID
