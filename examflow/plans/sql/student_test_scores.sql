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
, firsts AS (
  SELECT student_id, test_id, question_id,
         first(event_time ORDER BY event_time NULLS LAST, event_id) AS first_time,
         first(is_correct_answer ORDER BY event_time NULLS LAST, event_id) AS first_correct
  FROM ev WHERE event_type = 'answer_submit' AND student_id IS NOT NULL AND test_id IS NOT NULL
            AND question_id IS NOT NULL AND question_id <> ''
  GROUP BY ALL), pairs AS (
  SELECT student_id, test_id, bool_or(event_type = 'test_submit') AS submitted,
         count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions
  FROM ev WHERE student_id IS NOT NULL AND test_id IS NOT NULL GROUP BY ALL),
fa AS (SELECT student_id, test_id, count(*) AS answered, count(*) FILTER (WHERE first_correct) AS correct FROM firsts GROUP BY ALL),
scores AS (
  SELECT p.student_id, p.test_id, coalesce(fa.answered, 0) AS answered, coalesce(fa.correct, 0) AS correct,
         t.total_questions,
         CASE WHEN t.total_questions > 0 THEN coalesce(fa.correct, 0) / t.total_questions END AS score,
         coalesce(p.submitted, false) AS submitted, p.sessions
  FROM pairs p LEFT JOIN fa USING (student_id, test_id) LEFT JOIN test_catalog t ON t.test_id = p.test_id)
SELECT * FROM scores
