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
, c AS (
  SELECT test_id, question_id, upper(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AS answer_letter, count(*) AS submits
  FROM ev WHERE event_type = 'answer_submit' AND answer IS NOT NULL AND question_id <> ''
  GROUP BY ALL)
SELECT c.test_id, c.question_id, c.answer_letter, c.submits,
       c.submits / sum(c.submits) OVER (PARTITION BY c.test_id, c.question_id) AS share,
       CASE WHEN q.correct_answer IS NOT NULL THEN c.answer_letter = q.correct_answer END AS is_key
FROM c LEFT JOIN question_bank q ON q.test_id = c.test_id AND q.question_id = c.question_id
