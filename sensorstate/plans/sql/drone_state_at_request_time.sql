-- Each drone lookup request answered from the records appended at or before it.
SELECT r.request_id, d.sensorID,
  arg_max(d.latitude, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.latitude IS NOT NULL) AS latitude,
  arg_max(d.longitude, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.longitude IS NOT NULL) AS longitude,
  arg_max(d.altitude, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.altitude IS NOT NULL) AS altitude,
  arg_max(d.battery_pct, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.battery_pct IS NOT NULL) AS battery_pct,
  arg_max(d.sent_at, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.sent_at IS NOT NULL) AS sent_at
FROM lookup_requests r
JOIN drone_locations d ON d.sensorID = r.sensor_id AND d.appended_at <= r.requested_at
WHERE lower(r.sensor_type) = 'drone_locations'
GROUP BY r.request_id, d.sensorID
