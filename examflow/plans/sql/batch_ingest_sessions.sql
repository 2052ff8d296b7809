WITH parsed AS (
  SELECT *, CASE WHEN coalesce(try(json_valid(value)), false) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM event_log),
fields AS (
  SELECT *,
         json_exists(j, '$.client_ts') AS has_ts,
         json_extract_string(j, '$.client_ts') AS ts_text,
         regexp_extract(json_extract_string(j, '$.client_ts'),
           '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ]([0-9]{1,2}:[0-9]{1,2})(:[0-9]{1,2}(?:\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$',
           ['d', 'hm', 's', 'z']) AS p,
         regexp_full_match(json_extract_string(j, '$.client_ts'),
           '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ]([0-9]{1,2}:[0-9]{1,2})(:[0-9]{1,2}(?:\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AS ts_ok
  FROM parsed),
timed AS (
  SELECT *,
         CASE WHEN ts_ok THEN try_cast(p.d || ' ' || CASE WHEN p.hm = '' THEN '00:00' ELSE p.hm END
                                        || CASE WHEN p.s = '' THEN ':00' ELSE p.s END
                                        || CASE WHEN p.z = '' OR p.z = 'Z' THEN '+00:00' ELSE p.z END AS TIMESTAMPTZ) END AS event_time
  FROM fields),
classified AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'malformed_json'
              WHEN NOT has_ts THEN 'missing_client_ts'
              WHEN ts_text IS NOT NULL AND event_time IS NULL THEN 'bad_client_ts'
              WHEN coalesce(json_type(j, '$.event_id'), '') <> 'VARCHAR' THEN 'missing_event_id'
              ELSE 'accepted' END AS reason
  FROM timed)
, normalized AS (
  SELECT line_id, publish_ts,
         json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.event_type') AS event_type,
         json_extract_string(j, '$.test_id') AS test_id, json_extract_string(j, '$.student_id') AS student_id,
         json_extract_string(j, '$.question_id') AS question_id, json_extract_string(j, '$.session_id') AS session_id,
         json_extract_string(j, '$.answer') AS answer,
         CASE WHEN lower(json_extract_string(j, '$.is_correct_answer')) IN ('true', '1') THEN true
              WHEN lower(json_extract_string(j, '$.is_correct_answer')) IN ('false', '0') THEN false END AS is_correct_answer,
         CASE WHEN json_type(j, '$.attempt_no') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.attempt_no') AS INTEGER)
              WHEN json_type(j, '$.attempt_no') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.attempt_no'), '[0-9]+')
                THEN try_cast(json_extract_string(j, '$.attempt_no') AS INTEGER) END AS attempt_no,
         event_time,
         map_from_entries(list_transform(
           list_filter(json_keys(j), lambda k: k NOT IN ('event_id', 'event_type', 'test_id', 'student_id', 'question_id',
                                                    'session_id', 'answer', 'is_correct_answer', 'attempt_no', 'client_ts')),
           lambda k: {'key': k, 'value': json_extract_string(j, '$."' || k || '"')})) AS extras
  FROM classified WHERE reason = 'accepted')
, kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id, event_id ORDER BY publish_ts, line_id) AS r FROM normalized)
  WHERE r = 1 AND event_time IS NOT NULL)
SELECT session_id,
       first(test_id ORDER BY event_time, event_id, student_id NULLS LAST, test_id NULLS LAST) AS test_id,
       first(student_id ORDER BY event_time, event_id, student_id NULLS LAST, test_id NULLS LAST) AS student_id,
       min(event_time) AS session_start, max(event_time) AS session_end,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS duration_seconds,
       count(DISTINCT question_id) FILTER (WHERE question_id <> '') AS questions_viewed,
       count(*) FILTER (WHERE event_type IN ('answer_submit', 'question_submit')) AS questions_submitted,
       CAST(coalesce(max(gap_us) > 1800000000, false) AS INTEGER) AS expired,
       CAST(timezone('UTC', min(event_time)) AS DATE) AS event_day
FROM (SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time)) AS gap_us FROM kept)
GROUP BY session_id
