WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY student_id, event_id
      ORDER BY process_ts, event_id NULLS LAST, event_type NULLS LAST, test_id NULLS LAST,
               student_id NULLS LAST, question_id NULLS LAST, session_id NULLS LAST,
               answer NULLS LAST, is_correct_answer NULLS LAST, attempt_no NULLS LAST,
               event_time NULLS LAST, session_start_time NULLS LAST,
               is_late_submission_flag NULLS LAST, error_payload NULLS LAST, extras NULLS LAST) AS rn
    FROM landed_events)
  WHERE rn = 1)
, p AS (
  SELECT session_id, test_id, question_id,
         min(event_time) FILTER (WHERE event_type = 'page_view') AS v,
         min(event_time) FILTER (WHERE event_type = 'answer_submit') AS a
  FROM ev WHERE event_time IS NOT NULL AND session_id <> '' AND test_id IS NOT NULL AND question_id <> ''
  GROUP BY ALL),
vals AS (SELECT test_id, question_id, (epoch_us(a) - epoch_us(v)) / 1000000.0 AS s FROM p WHERE v IS NOT NULL AND a IS NOT NULL AND a >= v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY test_id, question_id ORDER BY s) AS pos,
                  count(*) OVER (PARTITION BY test_id, question_id) AS n FROM vals)
SELECT test_id, question_id, count(*) AS pairs,
       CAST(median(s) AS DOUBLE) AS median_seconds,
       min(s) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90_seconds
FROM ranked GROUP BY ALL
