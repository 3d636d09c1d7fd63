-- The nearest drone for each container, from both latest tables, by comparing every pair.
WITH drones AS (
  SELECT sensorID,
    arg_max(latitude, (appended_at, _partition, _offset)) FILTER (WHERE latitude IS NOT NULL) AS lat,
    arg_max(longitude, (appended_at, _partition, _offset)) FILTER (WHERE longitude IS NOT NULL) AS lon
  FROM drone_locations WHERE sensorID IS NOT NULL GROUP BY sensorID
), containers AS (
  SELECT SENSORID, arg_max(pos, (appended_at, _partition, _offset)) FILTER (WHERE pos IS NOT NULL) AS pos
  FROM cold_chain WHERE SENSORID IS NOT NULL GROUP BY SENSORID
), pairs AS (
  SELECT c.SENSORID, d.sensorID AS drone_id,
    2 * 6371 * asin(sqrt(least(1, sin(radians(d.lat - c.pos.lat) / 2) ** 2
      + cos(radians(c.pos.lat)) * cos(radians(d.lat)) * sin(radians(d.lon - c.pos.lon) / 2) ** 2))) AS distance_km
  FROM containers c LEFT JOIN drones d ON d.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180
  WHERE c.pos.lat BETWEEN -90 AND 90 AND c.pos.lon BETWEEN -180 AND 180
)
SELECT SENSORID, first(drone_id ORDER BY round(distance_km, 9), encode(drone_id)) AS drone_id, min(distance_km) AS distance_km
FROM pairs GROUP BY SENSORID
