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
, qs AS (
  SELECT test_id, question_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS total_page_views,
         count(*) FILTER (WHERE event_type IN ('answer_submit', 'answer_resubmit')) AS total_attempts,
         count(*) FILTER (WHERE event_type = 'answer_resubmit') AS total_resubmits,
         count(*) FILTER (WHERE event_type = 'answer_submit' AND is_correct_answer IS TRUE) AS correct_answers,
         count(*) FILTER (WHERE event_type = 'answer_submit' AND is_correct_answer IS FALSE) AS wrong_answers,
         CASE WHEN count(attempt_no) > 0
              THEN (count(*) FILTER (WHERE event_type = 'answer_submit' AND is_correct_answer IS FALSE)) / count(attempt_no)
              ELSE 0.0 END AS wrong_answer_rate,
         min(event_time) AS first_seen_ts, max(event_time) AS last_seen_ts
  FROM ev WHERE question_id IS NOT NULL GROUP BY test_id, question_id)
SELECT test_id, question_id, CAST(rank AS INTEGER) AS rank, wrong_answer_rate, wrong_answers FROM (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY wrong_answer_rate DESC, wrong_answers DESC, question_id) AS rank
  FROM qs WHERE test_id IS NOT NULL AND question_id <> '')
WHERE rank <= 5
