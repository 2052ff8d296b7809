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
, active AS (
  SELECT DISTINCT CAST(timezone('UTC', e.event_time) AS DATE) AS day, e.student_id, t.subject
  FROM ev e LEFT JOIN test_catalog t ON t.test_id = e.test_id
  WHERE e.event_time IS NOT NULL AND e.student_id IS NOT NULL),
grouped AS (
  SELECT true AS by_subject, subject, student_id, day FROM active
  UNION SELECT false, NULL, student_id, day FROM active),
days AS (SELECT DISTINCT by_subject, subject, day + i AS day FROM grouped, (SELECT CAST(range AS INTEGER) AS i FROM range(28))
         WHERE day + i <= (SELECT max(day) FROM active))
SELECT d.by_subject, d.subject, CAST(d.day AS DATE) AS day,
       count(DISTINCT g.student_id) FILTER (WHERE g.day = d.day) AS students_1d,
       count(DISTINCT g.student_id) FILTER (WHERE g.day > d.day - 7) AS students_7d,
       count(DISTINCT g.student_id) AS students_28d
FROM days d JOIN grouped g ON g.by_subject = d.by_subject AND g.subject IS NOT DISTINCT FROM d.subject
                              AND g.day <= d.day AND g.day > d.day - 28
GROUP BY ALL
