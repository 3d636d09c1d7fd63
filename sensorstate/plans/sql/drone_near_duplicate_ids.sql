-- Drone ids whose trimmed, lower-cased form is shared with another distinct id.
WITH ids AS (
  SELECT sensorID AS sensor_id,
         lower(regexp_replace(sensorID, '^\s+|\s+$', '', 'g')) AS normal_id,
         count(DISTINCT (_partition, _offset)) AS records
  FROM drone_locations WHERE sensorID IS NOT NULL GROUP BY sensorID)
SELECT normal_id, sensor_id, records
FROM ids
WHERE normal_id IN (SELECT normal_id FROM ids GROUP BY normal_id HAVING count(*) > 1)
