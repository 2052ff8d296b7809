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
  GROUP BY ALL), fixed AS (
  SELECT f.*, EXISTS (SELECT 1 FROM ev r WHERE r.event_type = 'answer_resubmit' AND r.is_correct_answer IS TRUE
                        AND r.student_id = f.student_id AND r.test_id = f.test_id AND r.question_id = f.question_id
                        AND r.event_time > f.first_time) AS fixed_later
  FROM firsts f)
SELECT test_id, question_id, count(*) AS first_answers,
       count(*) FILTER (WHERE first_correct IS FALSE) AS wrong_first,
       count(*) FILTER (WHERE first_correct IS FALSE AND fixed_later) AS fixed_later,
       CASE WHEN count(*) FILTER (WHERE first_correct IS FALSE) > 0
            THEN (count(*) FILTER (WHERE first_correct IS FALSE AND fixed_later)) / count(*) FILTER (WHERE first_correct IS FALSE) END AS fix_rate
FROM fixed GROUP BY ALL
