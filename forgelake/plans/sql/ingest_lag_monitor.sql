WITH hours AS (
  SELECT archive_hour, count(*) AS event_count, count(*) FILTER (created_at < archive_hour) AS late_count,
         count(*) FILTER (created_at >= archive_hour + INTERVAL 1 HOUR) AS early_count,
         list_sort(list((epoch_us(ingested_at) - epoch_us(created_at)) / 1e6)) AS lags
  FROM event_raw GROUP BY archive_hour
)
SELECT * EXCLUDE (lags), lags[(event_count + 1) // 2] AS median_lag_seconds,
       lags[(95 * event_count + 99) // 100] AS p95_lag_seconds, lags[-1] AS max_lag_seconds
FROM hours
