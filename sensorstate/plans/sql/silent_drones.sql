-- Per drone: distinct records, last append time, and seconds of silence at the log's end.
WITH per AS (
  SELECT sensorID, count(DISTINCT (_partition, _offset)) AS records, max(appended_at) AS last_seen
  FROM drone_locations WHERE sensorID IS NOT NULL GROUP BY sensorID)
SELECT sensorID, records, last_seen,
       CAST(epoch_us((SELECT max(appended_at) FROM drone_locations)) - epoch_us(last_seen) AS DOUBLE) / 1000000 AS silent_seconds
FROM per
