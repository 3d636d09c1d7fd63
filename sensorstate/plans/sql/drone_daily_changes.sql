-- For each UTC day and each drone it touched, the drone's state at the end of that day.
WITH touched AS (
  SELECT DISTINCT CAST(appended_at AS DATE) AS batch_day, sensorID
  FROM drone_locations WHERE sensorID IS NOT NULL)
SELECT t.batch_day, t.sensorID,
  arg_max(d.latitude, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.latitude IS NOT NULL) AS latitude,
  arg_max(d.longitude, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.longitude IS NOT NULL) AS longitude,
  arg_max(d.altitude, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.altitude IS NOT NULL) AS altitude,
  arg_max(d.battery_pct, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.battery_pct IS NOT NULL) AS battery_pct,
  arg_max(d.sent_at, (d.appended_at, d._partition, d._offset)) FILTER (WHERE d.sent_at IS NOT NULL) AS sent_at
FROM touched t
JOIN drone_locations d ON d.sensorID = t.sensorID AND CAST(d.appended_at AS DATE) <= t.batch_day
GROUP BY t.batch_day, t.sensorID
