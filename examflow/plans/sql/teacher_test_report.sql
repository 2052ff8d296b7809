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
, act AS (
  SELECT t.teacher_id, count(DISTINCT e.session_id) FILTER (WHERE e.session_id <> '') AS sessions,
         count(DISTINCT e.student_id) AS students,
         count(*) FILTER (WHERE e.event_type = 'answer_submit' AND e.is_correct_answer IS TRUE) AS correct,
         count(*) FILTER (WHERE e.event_type = 'answer_submit' AND e.is_correct_answer IS FALSE) AS wrong
  FROM ev e JOIN test_catalog t ON t.test_id = e.test_id GROUP BY t.teacher_id),
owned AS (
  SELECT teacher_id, count(*) AS tests,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ev e WHERE e.test_id = t.test_id)) AS active_tests
  FROM test_catalog t GROUP BY teacher_id)
SELECT o.teacher_id, r.name AS teacher_name, o.tests, o.active_tests,
       coalesce(a.sessions, 0) AS sessions, coalesce(a.students, 0) AS students,
       coalesce(a.correct, 0) AS correct, coalesce(a.wrong, 0) AS wrong,
       CASE WHEN coalesce(a.correct, 0) + coalesce(a.wrong, 0) > 0 THEN a.correct / (a.correct + a.wrong) END AS correct_rate
FROM owned o LEFT JOIN act a USING (teacher_id) LEFT JOIN teacher_roster r ON r.teacher_id = o.teacher_id
