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
SELECT e.event_id, e.student_id, e.test_id, e.session_id, e.event_time, t.deadline_date,
       CAST(CAST(timezone('UTC', e.event_time) AS DATE) - t.deadline_date AS INTEGER) AS days_over
FROM ev e JOIN test_catalog t ON t.test_id = e.test_id
WHERE e.event_type = 'test_submit' AND e.event_time IS NOT NULL AND t.deadline_date IS NOT NULL
  AND t.deadline_date < CAST(timezone('UTC', e.event_time) AS DATE)
