WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY student_id, event_id
      ORDER BY process_ts, event_id NULLS LAST, event_type NULLS LAST, test_id NULLS LAST,
               student_id NULLS LAST, question_id NULLS LAST, session_id NULLS LAST,
               answer NULLS LAST, is_correct_answer NULLS LAST, attempt_no NULLS LAST,
               event_time NULLS LAST, session_start_time NULLS LAST,
               is_late_submission_flag NULLS LAST, error_payload NULLS LAST, extras NULLS LAST) AS rn
  FROM landed_events),
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT CAST(timezone('UTC', r.process_ts) AS DATE) AS load_day, count(*) AS rows,
       count(DISTINCT {'s': r.student_id, 'e': r.event_id}) AS events,
       count(*) FILTER (WHERE r.rn > 1) AS repeats,
       count(*) FILTER (WHERE r.rn > 1 AND NOT (
         r.event_type IS NOT DISTINCT FROM k.event_type AND r.test_id IS NOT DISTINCT FROM k.test_id
         AND r.question_id IS NOT DISTINCT FROM k.question_id AND r.session_id IS NOT DISTINCT FROM k.session_id
         AND r.answer IS NOT DISTINCT FROM k.answer AND r.is_correct_answer IS NOT DISTINCT FROM k.is_correct_answer
         AND r.attempt_no IS NOT DISTINCT FROM k.attempt_no AND r.event_time IS NOT DISTINCT FROM k.event_time
         AND r.session_start_time IS NOT DISTINCT FROM k.session_start_time
         AND r.is_late_submission_flag IS NOT DISTINCT FROM k.is_late_submission_flag
         AND r.error_payload IS NOT DISTINCT FROM k.error_payload AND r.extras IS NOT DISTINCT FROM k.extras)) AS differing_repeats
FROM ranked r JOIN kept k ON r.student_id IS NOT DISTINCT FROM k.student_id AND r.event_id = k.event_id
GROUP BY 1
