-- The drone log with each (_partition, _offset) once.
SELECT DISTINCT * FROM drone_locations
