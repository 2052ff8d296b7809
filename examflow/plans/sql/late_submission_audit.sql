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
, starts AS (
  SELECT session_id, min(event_time) AS start_time FROM ev
  WHERE event_type = 'session_start' AND session_id <> '' AND event_time IS NOT NULL GROUP BY session_id),
audit AS (
  SELECT e.event_id, e.student_id, e.session_id, e.test_id, e.event_type, e.event_time,
         s.start_time + INTERVAL 30 MINUTE AS expires_at,
         e.event_time > s.start_time + INTERVAL 30 MINUTE AS is_late,
         CASE WHEN e.event_time > s.start_time + INTERVAL 30 MINUTE
              THEN (epoch_us(e.event_time) - epoch_us(s.start_time + INTERVAL 30 MINUTE)) // 1000000 END AS seconds_late
  FROM ev e LEFT JOIN starts s ON e.session_id = s.session_id
  WHERE e.event_type IN ('answer_submit', 'answer_resubmit', 'test_submit'))
SELECT *, CASE WHEN is_late THEN seconds_late <= 900 END AS within_tolerance FROM audit
