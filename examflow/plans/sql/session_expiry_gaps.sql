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
SELECT session_id, count(*) AS events,
       max(gap_us) // 1000000 AS max_gap_seconds,
       count(*) FILTER (WHERE gap_us > 1800000000) AS long_gaps,
       CAST(count(*) FILTER (WHERE gap_us > 1800000000) > 0 AS INTEGER) AS expired
FROM (SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time)) AS gap_us
      FROM ev WHERE event_time IS NOT NULL)
GROUP BY session_id
