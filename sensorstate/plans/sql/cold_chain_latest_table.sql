-- Each container's newest non-NULL value of every column; nested values taken whole.
SELECT SENSORID,
  arg_max(temp_c, (appended_at, _partition, _offset)) FILTER (WHERE temp_c IS NOT NULL) AS temp_c,
  arg_max(humidity, (appended_at, _partition, _offset)) FILTER (WHERE humidity IS NOT NULL) AS humidity,
  arg_max(door_open, (appended_at, _partition, _offset)) FILTER (WHERE door_open IS NOT NULL) AS door_open,
  arg_max(status, (appended_at, _partition, _offset)) FILTER (WHERE status IS NOT NULL) AS status,
  arg_max(pos, (appended_at, _partition, _offset)) FILTER (WHERE pos IS NOT NULL) AS pos,
  arg_max(probe_temps, (appended_at, _partition, _offset)) FILTER (WHERE probe_temps IS NOT NULL) AS probe_temps,
  arg_max(firmware, (appended_at, _partition, _offset)) FILTER (WHERE firmware IS NOT NULL) AS firmware,
  arg_max(note, (appended_at, _partition, _offset)) FILTER (WHERE note IS NOT NULL) AS note
FROM cold_chain
WHERE SENSORID IS NOT NULL
GROUP BY SENSORID
