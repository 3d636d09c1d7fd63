-- Unbroken runs of readings above 8 degrees, with what was last known of door and position at their start.
WITH log AS (SELECT DISTINCT ON (_partition, _offset) * FROM cold_chain WHERE SENSORID IS NOT NULL),
known AS (
  SELECT *,
    last_value(door_open IGNORE NULLS) OVER sofar AS door_known,
    last_value(pos IGNORE NULLS) OVER sofar AS pos_known
  FROM log
  WINDOW sofar AS (PARTITION BY SENSORID ORDER BY appended_at, _partition, _offset ROWS UNBOUNDED PRECEDING)),
readings AS (
  SELECT *, temp_c > 8 AS warm,
    lag(temp_c > 8) OVER byplace IS DISTINCT FROM (temp_c > 8) AS turns
  FROM known WHERE temp_c IS NOT NULL AND NOT isnan(temp_c)
  WINDOW byplace AS (PARTITION BY SENSORID ORDER BY appended_at, _partition, _offset)),
numbered AS (
  SELECT *, sum(turns::INT) OVER (PARTITION BY SENSORID ORDER BY appended_at, _partition, _offset ROWS UNBOUNDED PRECEDING) AS run
  FROM readings),
stretches AS (
  SELECT SENSORID, run, bool_and(warm) AS warm, min(appended_at) AS started_at, count(*) AS readings, max(temp_c) AS peak_temp_c,
    first(door_known ORDER BY appended_at, _partition, _offset) AS door_open,
    first(pos_known ORDER BY appended_at, _partition, _offset) AS pos
  FROM numbered GROUP BY SENSORID, run)
SELECT s.SENSORID, s.started_at, n.started_at AS ended_at, s.readings, s.peak_temp_c, s.door_open, s.pos
FROM stretches s LEFT JOIN stretches n ON n.SENSORID = s.SENSORID AND n.run = s.run + 1
WHERE s.warm
