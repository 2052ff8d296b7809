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
  SELECT student_id, test_id, question_id, is_correct_answer, event_time,
         upper(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AS letter
  FROM (SELECT *, row_number() OVER (PARTITION BY student_id, test_id, question_id
                                     ORDER BY event_time NULLS LAST, event_id) AS n
        FROM ev WHERE event_type = 'answer_submit' AND student_id IS NOT NULL AND test_id IS NOT NULL
                  AND question_id <> '')
  WHERE n = 1),
wrong AS (SELECT * FROM firsts WHERE is_correct_answer = false AND event_time IS NOT NULL AND letter <> ''),
matched AS (
  SELECT a.test_id, a.student_id AS student_a, b.student_id AS student_b,
         a.letter = b.letter AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 120000000 AS shared,
         least(a.event_time, b.event_time) AS low, greatest(a.event_time, b.event_time) AS high
  FROM wrong a JOIN wrong b ON a.test_id = b.test_id AND a.question_id = b.question_id AND a.student_id < b.student_id)
SELECT test_id, student_a, student_b, count(*) FILTER (WHERE shared) AS shared_wrong, count(*) AS both_wrong,
       min(low) FILTER (WHERE shared) AS first_shared, max(high) FILTER (WHERE shared) AS last_shared
FROM matched GROUP BY ALL HAVING count(*) FILTER (WHERE shared) >= 3
