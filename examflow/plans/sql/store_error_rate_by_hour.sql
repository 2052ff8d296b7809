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
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour_of_day,
       count(*) FILTER (WHERE event_type IN ('answer_submit', 'answer_resubmit', 'question_submit', 'test_submit')) AS submits,
       count(*) FILTER (WHERE event_type = 'store_error') AS store_errors,
       CASE WHEN count(*) FILTER (WHERE event_type IN ('answer_submit', 'answer_resubmit', 'question_submit', 'test_submit', 'store_error')) > 0
            THEN (count(*) FILTER (WHERE event_type = 'store_error'))
                 / count(*) FILTER (WHERE event_type IN ('answer_submit', 'answer_resubmit', 'question_submit', 'test_submit', 'store_error'))
            ELSE 0.0 END AS error_rate
FROM ev WHERE event_time IS NOT NULL GROUP BY 1
