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
answers AS (
  SELECT e.student_id, e.test_id, e.question_id, e.event_time, e.event_id,
         coalesce(e.event_time > s.start_time + INTERVAL 30 MINUTE, false) AS late,
         upper(regexp_replace(e.answer, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(q.correct_answer, '^\s+|\s+$', '', 'g')) AS "right"
  FROM ev e JOIN question_bank q ON q.test_id = e.test_id AND q.question_id = e.question_id
       LEFT JOIN starts s ON e.session_id = s.session_id
  WHERE e.event_type IN ('answer_submit', 'answer_resubmit') AND e.student_id IS NOT NULL AND e.answer IS NOT NULL),
finals AS (
  SELECT student_id, test_id, question_id,
         first("right" ORDER BY event_time DESC NULLS LAST, event_id DESC) FILTER (WHERE NOT late) AS final_right,
         first("right" ORDER BY event_time DESC NULLS LAST, event_id DESC) AS any_right
  FROM answers GROUP BY ALL),
sizes AS (SELECT test_id, count(*) AS questions FROM question_bank GROUP BY test_id)
SELECT f.student_id, f.test_id, any_value(s.questions) AS questions, count(final_right) AS answered,
       count(*) FILTER (WHERE final_right) AS correct, count(*) FILTER (WHERE final_right) / any_value(s.questions) AS score,
       count(*) FILTER (WHERE any_right) AS correct_with_late
FROM finals f JOIN sizes s ON s.test_id = f.test_id GROUP BY f.student_id, f.test_id
