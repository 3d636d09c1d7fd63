-- Every row of the drone log, copies and NULL ids included.
SELECT * FROM drone_locations
