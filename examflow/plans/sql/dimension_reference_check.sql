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
SELECT 'event_test' AS kind, test_id AS ref_value, count(*) AS rows FROM ev
WHERE test_id IS NOT NULL AND test_id NOT IN (SELECT test_id FROM test_catalog) GROUP BY test_id
UNION ALL
SELECT 'event_question', test_id || '/' || question_id, count(*) FROM ev e
WHERE test_id IS NOT NULL AND question_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM question_bank q WHERE q.test_id = e.test_id AND q.question_id = e.question_id)
GROUP BY test_id, question_id
UNION ALL
SELECT 'event_student', student_id, count(*) FROM ev
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student_changes) GROUP BY student_id
UNION ALL
SELECT 'test_teacher', teacher_id, count(*) FROM test_catalog
WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT teacher_id FROM teacher_roster) GROUP BY teacher_id
