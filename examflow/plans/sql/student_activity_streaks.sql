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
, d AS (
  SELECT DISTINCT student_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM ev
  WHERE student_id IS NOT NULL AND event_time IS NOT NULL),
runs AS (
  SELECT student_id, day - CAST(row_number() OVER (PARTITION BY student_id ORDER BY day) AS INTEGER) AS grp, day FROM d),
lens AS (SELECT student_id, grp, count(*) AS len, min(day) AS start FROM runs GROUP BY ALL)
SELECT student_id, sum(len)::BIGINT AS active_days, max(len) AS longest_streak,
       first(start ORDER BY len DESC, start) AS streak_start
FROM lens GROUP BY student_id
