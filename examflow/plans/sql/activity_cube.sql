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
, daily AS (
  SELECT student_id, name, class, email, day AS start_date FROM (
    SELECT *, CAST(timezone('UTC', changed_at) AS DATE) AS day,
           row_number() OVER (PARTITION BY student_id, CAST(timezone('UTC', changed_at) AS DATE)
                              ORDER BY changed_at DESC, change_id DESC) AS r
    FROM (SELECT DISTINCT * FROM student_changes))
  WHERE r = 1),
kept AS (
  SELECT * FROM (
    SELECT *, lag(start_date) OVER w IS NULL
              OR NOT (name IS NOT DISTINCT FROM lag(name) OVER w AND class IS NOT DISTINCT FROM lag(class) OVER w
                      AND email IS NOT DISTINCT FROM lag(email) OVER w) AS keep
    FROM daily WINDOW w AS (PARTITION BY student_id ORDER BY start_date))
  WHERE keep),
dim AS (
  SELECT student_id, name, class, email, start_date,
         lead(start_date) OVER (PARTITION BY student_id ORDER BY start_date) AS end_date,
         lead(start_date) OVER (PARTITION BY student_id ORDER BY start_date) IS NULL AS is_current
  FROM kept), asof_ev AS (
  SELECT e.*, d.name, d.class, d.email, d.start_date AS version_start_date
  FROM ev e LEFT JOIN dim d
    ON d.student_id = e.student_id AND d.start_date <= CAST(timezone('UTC', e.event_time) AS DATE)
   AND (d.end_date IS NULL OR CAST(timezone('UTC', e.event_time) AS DATE) < d.end_date)), placed AS (
  SELECT e.*, t.subject, CAST(date_trunc('week', CAST(timezone('UTC', e.event_time) AS DATE)) AS DATE) AS week
  FROM asof_ev e LEFT JOIN test_catalog t ON t.test_id = e.test_id WHERE e.event_time IS NOT NULL),
counted AS (
  SELECT grouping(subject) = 0 AS by_subject, grouping(class) = 0 AS by_class, grouping(week) = 0 AS by_week,
         subject, class, week, count(DISTINCT student_id) AS students,
         count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'answer_submit' AND is_correct_answer) AS correct,
         count(*) FILTER (WHERE event_type = 'answer_submit' AND NOT is_correct_answer) AS wrong
  FROM placed GROUP BY CUBE (subject, class, week))
SELECT *, CASE WHEN correct + wrong > 0 THEN correct / (correct + wrong) END AS correct_rate FROM counted WHERE events > 0
