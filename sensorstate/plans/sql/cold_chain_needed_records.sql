-- Records that are their container's newest with a value in some column, or its newest if none has any.
WITH log AS (SELECT DISTINCT ON (_partition, _offset) * FROM cold_chain WHERE SENSORID IS NOT NULL),
ranked AS (
  SELECT *, row(appended_at, _partition, _offset) AS place FROM log),
newest AS (
  SELECT SENSORID AS id, max(place) AS any_value,
         [max(place) FILTER (temp_c IS NOT NULL), max(place) FILTER (humidity IS NOT NULL),
          max(place) FILTER (door_open IS NOT NULL), max(place) FILTER (status IS NOT NULL),
          max(place) FILTER (pos IS NOT NULL), max(place) FILTER (probe_temps IS NOT NULL),
          max(place) FILTER (firmware IS NOT NULL), max(place) FILTER (note IS NOT NULL)] AS places
  FROM ranked GROUP BY SENSORID)
SELECT r.* EXCLUDE (place)
FROM ranked r JOIN newest n ON r.SENSORID = n.id
WHERE list_contains(n.places, r.place) OR (list_aggregate(n.places, 'count') = 0 AND r.place = n.any_value)
