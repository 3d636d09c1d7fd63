-- The cold_chain log with the key first, the payload in source order, then the place.
SELECT SENSORID, temp_c, humidity, door_open, status, pos, probe_temps, firmware, note,
       appended_at, _partition, _offset
FROM cold_chain
WHERE SENSORID IS NOT NULL
