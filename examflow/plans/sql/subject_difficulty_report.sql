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
, ans AS (
  SELECT test_id, question_id, count(*) FILTER (WHERE is_correct_answer IS TRUE) AS c,
         count(*) FILTER (WHERE is_correct_answer IS FALSE) AS w
  FROM ev WHERE event_type = 'answer_submit' GROUP BY ALL)
SELECT t.subject, q.difficulty_tag, count(*) AS questions,
       CAST(coalesce(sum(a.c), 0) AS BIGINT) AS correct, CAST(coalesce(sum(a.w), 0) AS BIGINT) AS wrong,
       CASE WHEN coalesce(sum(a.c), 0) + coalesce(sum(a.w), 0) > 0 THEN sum(a.w) / (sum(a.c) + sum(a.w)) END AS wrong_rate
FROM question_bank q LEFT JOIN test_catalog t ON t.test_id = q.test_id
LEFT JOIN ans a ON a.test_id = q.test_id AND a.question_id = q.question_id
GROUP BY ALL
