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
SELECT e.event_id, e.student_id, e.test_id, e.question_id, e.answer, q.correct_answer, e.is_correct_answer,
       lower(trim(e.answer)) = lower(q.correct_answer) AS key_says
FROM ev e JOIN (SELECT DISTINCT test_id, question_id, correct_answer FROM question_bank) q
  ON q.test_id = e.test_id AND q.question_id = e.question_id
WHERE e.event_type IN ('answer_submit', 'answer_resubmit') AND e.answer IS NOT NULL AND e.is_correct_answer IS NOT NULL
  AND (lower(trim(e.answer)) = lower(q.correct_answer)) <> e.is_correct_answer
