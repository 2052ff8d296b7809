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
SELECT student_id, test_id, question_id, count(*) AS attempts,
       list(answer ORDER BY event_time, attempt_no NULLS LAST, event_id) AS answers,
       list(is_correct_answer ORDER BY event_time, attempt_no NULLS LAST, event_id) AS corrects,
       last(is_correct_answer ORDER BY event_time, attempt_no NULLS LAST, event_id) AS final_correct
FROM ev WHERE event_type IN ('answer_submit', 'answer_resubmit') AND student_id IS NOT NULL AND test_id IS NOT NULL
          AND event_time IS NOT NULL AND question_id <> ''
GROUP BY ALL
