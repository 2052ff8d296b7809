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
         first(is_correct_answer ORDER BY event_time NULLS LAST, event_id) AS c
  FROM ev WHERE event_type = 'answer_submit' AND student_id IS NOT NULL AND test_id IS NOT NULL
            AND question_id IS NOT NULL AND question_id <> ''
  GROUP BY ALL),
y AS (SELECT student_id, test_id, question_id, CASE WHEN c THEN 1.0 ELSE 0.0 END AS y FROM firsts WHERE c IS NOT NULL),
r AS (
  SELECT y.*, (sum(y) OVER (PARTITION BY student_id, test_id) - y) / (count(*) OVER (PARTITION BY student_id, test_id) - 1) AS rest,
         count(*) OVER (PARTITION BY student_id, test_id) AS answered
  FROM y)
SELECT test_id, question_id, count(*) AS students, avg(y) AS correct_share,
       CASE WHEN stddev_pop(y) > 0 AND stddev_pop(rest) > 0 THEN corr(y, rest) END AS discrimination
FROM r WHERE answered > 1 GROUP BY ALL
