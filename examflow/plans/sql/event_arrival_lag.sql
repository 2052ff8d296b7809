WITH lags AS (
  SELECT CAST(timezone('UTC', process_ts) AS DATE) AS load_day,
         (epoch_us(process_ts) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM landed_events WHERE event_time IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_day ORDER BY lag) AS pos, count(*) OVER (PARTITION BY load_day) AS n
  FROM lags)
SELECT load_day, count(*) AS rows,
       min(lag) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50_lag,
       min(lag) FILTER (WHERE pos = (n * 95 + 99) // 100) AS p95_lag,
       max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 3600) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS negative_rows
FROM ranked GROUP BY load_day
