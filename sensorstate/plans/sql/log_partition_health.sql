-- Per log partition: rows, records, redeliveries, offset range and gaps, time range.
WITH logs AS (
  SELECT 'drone_locations' AS log, _partition AS partition, _offset AS "offset", appended_at AS t FROM drone_locations
  UNION ALL
  SELECT 'cold_chain', _partition, _offset, appended_at FROM cold_chain
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp" FROM topic_records)
SELECT log, partition,
  count(*) AS rows,
  count(DISTINCT "offset") AS records,
  count(*) - count(DISTINCT "offset") AS redelivered,
  min("offset") AS min_offset,
  max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
  min(t) AS first_time,
  max(t) AS last_time
FROM logs
GROUP BY log, partition
