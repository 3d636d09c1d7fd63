-- Types active after applying every request in cmd_id order, with the add that activated each.
WITH RECURSIVE
fields AS (
  SELECT schema_id, unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS f
  FROM schema_subjects),
typed AS (
  SELECT schema_id,
         json_extract_string(f, '$.name') AS name,
         CASE WHEN json_type(json_extract(f, '$.type')) = 'ARRAY'
              THEN list_filter(CAST(json_extract(f, '$.type') AS JSON[]), lambda b: CAST(b AS VARCHAR) <> '"null"')
              ELSE [json_extract(f, '$.type')] END AS branches
  FROM fields),
checks AS (
  SELECT schema_id,
         count(*) FILTER (WHERE lower(name) = 'sensorid') = 1
         AND bool_or(lower(name) = 'sensorid' AND len(branches) = 1 AND CAST(branches[1] AS VARCHAR) = '"string"')
         AND count(*) > 1
         AND NOT bool_or(lower(name) IN ('batch_id', '_partition', '_offset')) AS usable
  FROM typed GROUP BY schema_id),
newest AS (
  SELECT subject, arg_max(schema_id, version) AS schema_id FROM schema_subjects GROUP BY subject),
cmds AS (
  SELECT row_number() OVER (ORDER BY c.cmd_id) AS n, c.cmd_id, c.action, c.sensor_type,
         lower(c.sensor_type) AS norm,
         coalesce(regexp_full_match(c.sensor_type, '[A-Za-z_][A-Za-z0-9_]*'), false) AS name_ok,
         n.schema_id IS NOT NULL AS has_schema,
         coalesce(k.usable, false) AS usable
  FROM type_commands c
  LEFT JOIN newest n ON n.subject = c.topic || '-value'
  LEFT JOIN checks k ON k.schema_id = n.schema_id),
steps(n, active, cmd_id, action, sensor_type, outcome) AS (
  SELECT 0, CAST([] AS VARCHAR[]), NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
  UNION ALL
  SELECT c.n,
    CASE WHEN c.name_ok AND c.action = 'add' AND NOT list_contains(s.active, c.norm) AND c.has_schema AND c.usable
           THEN list_append(s.active, c.norm)
         WHEN c.name_ok AND c.action = 'remove' AND list_contains(s.active, c.norm)
           THEN list_filter(s.active, lambda x: x <> c.norm)
         ELSE s.active END,
    c.cmd_id, c.action, c.sensor_type,
    CASE WHEN NOT c.name_ok THEN 'invalid_name'
         WHEN c.action = 'add' THEN
           CASE WHEN list_contains(s.active, c.norm) THEN 'already_exists'
                WHEN NOT c.has_schema THEN 'no_schema'
                WHEN NOT c.usable THEN 'invalid_schema'
                ELSE 'added' END
         ELSE CASE WHEN list_contains(s.active, c.norm) THEN 'removed' ELSE 'not_found' END END
  FROM steps s JOIN cmds c ON c.n = s.n + 1)
,
final AS (SELECT active FROM steps ORDER BY n DESC LIMIT 1),
activations AS (
  SELECT lower(s.sensor_type) AS norm, arg_max(s.cmd_id, s.cmd_id) AS added_cmd_id
  FROM steps s WHERE s.outcome = 'added' GROUP BY 1)
SELECT c.sensor_type, c.topic, n.schema_id, a.added_cmd_id
FROM activations a
JOIN type_commands c ON c.cmd_id = a.added_cmd_id
JOIN newest n ON n.subject = c.topic || '-value'
WHERE list_contains((SELECT active FROM final), a.norm)
