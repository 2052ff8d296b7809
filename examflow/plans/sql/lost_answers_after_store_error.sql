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
SELECT e.event_id, e.student_id, e.session_id, e.test_id, e.question_id, e.event_time,
       (SELECT max(s.event_time) FROM ev s WHERE s.session_id = e.session_id AND s.question_id = e.question_id
          AND s.event_type IN ('answer_submit', 'answer_resubmit', 'question_submit') AND s.event_time < e.event_time) AS last_submit_time
FROM ev e
WHERE e.event_type = 'store_error' AND e.session_id <> '' AND e.question_id <> '' AND e.event_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ev s WHERE s.session_id = e.session_id AND s.question_id = e.question_id
                    AND s.event_type IN ('answer_submit', 'answer_resubmit', 'question_submit') AND s.event_time >= e.event_time)
