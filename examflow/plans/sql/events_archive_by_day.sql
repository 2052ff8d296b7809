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
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_day, count(*) AS rows, count(DISTINCT student_id) AS students
FROM ev GROUP BY 1
