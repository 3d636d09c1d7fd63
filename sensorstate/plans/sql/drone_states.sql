-- Every state each drone was in: the newest non-NULL values so far, one row until a value changes.
WITH running AS (
  SELECT sensorID, appended_at AS t, _partition, _offset,
         last_value(latitude IGNORE NULLS) OVER w AS latitude,
         last_value(longitude IGNORE NULLS) OVER w AS longitude,
         last_value(altitude IGNORE NULLS) OVER w AS altitude,
         last_value(battery_pct IGNORE NULLS) OVER w AS battery_pct,
         last_value(sent_at IGNORE NULLS) OVER w AS sent_at
  FROM drone_locations WHERE sensorID IS NOT NULL
  WINDOW w AS (PARTITION BY sensorID ORDER BY appended_at, _partition, _offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
moments AS (
  SELECT * FROM running
  QUALIFY row_number() OVER (PARTITION BY sensorID, t ORDER BY _partition DESC, _offset DESC) = 1),
compared AS (
  SELECT *, row(latitude, longitude, altitude, battery_pct, sent_at) AS state,
         lag(row(latitude, longitude, altitude, battery_pct, sent_at)) OVER (PARTITION BY sensorID ORDER BY t) AS was
  FROM moments)
SELECT sensorID, t AS valid_from, lead(t) OVER (PARTITION BY sensorID ORDER BY t) AS valid_to,
       latitude, longitude, altitude, battery_pct, sent_at
FROM compared WHERE was IS NULL OR state IS DISTINCT FROM was
