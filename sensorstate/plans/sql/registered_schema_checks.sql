-- Every registered schema with the first sensor-type rule it breaks, or 'ok'.
WITH fields AS (
  SELECT schema_id, unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS f
  FROM schema_subjects),
typed AS (
  SELECT schema_id,
         json_extract_string(f, '$.name') AS name,
         CASE WHEN json_type(json_extract(f, '$.type')) = 'ARRAY'
              THEN list_filter(CAST(json_extract(f, '$.type') AS JSON[]), lambda b: CAST(b AS VARCHAR) <> '"null"')
              ELSE [json_extract(f, '$.type')] END AS branches
  FROM fields),
per_schema AS (
  SELECT schema_id,
         count(*) AS n_fields,
         count(*) FILTER (WHERE lower(name) = 'sensorid') AS n_keys,
         bool_or(lower(name) = 'sensorid' AND len(branches) = 1 AND CAST(branches[1] AS VARCHAR) = '"string"') AS key_is_string,
         bool_or(lower(name) IN ('batch_id', '_partition', '_offset')) AS has_reserved
  FROM typed GROUP BY schema_id)
SELECT s.schema_id, s.subject, s.version,
  CASE WHEN coalesce(p.n_keys, 0) = 0 THEN 'no_key'
       WHEN p.n_keys > 1 THEN 'duplicate_key'
       WHEN NOT p.key_is_string THEN 'key_not_string'
       WHEN p.n_fields = 1 THEN 'no_payload'
       WHEN p.has_reserved THEN 'reserved_name'
       ELSE 'ok' END AS reason
FROM schema_subjects s LEFT JOIN per_schema p USING (schema_id)
