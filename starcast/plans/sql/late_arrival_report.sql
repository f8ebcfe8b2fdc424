-- Delivery lag after the review day, per review month.
WITH d AS (SELECT DISTINCT review_id, loaded_at, time FROM review_feed),
l AS (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS DATE) AS month, epoch_us(loaded_at) - time * 1000000 AS lag FROM d)
SELECT month, count(*) AS deliveries, count(*) FILTER (WHERE lag > 30 * 86400000000) AS late,
       count(*) FILTER (WHERE lag > 30 * 86400000000) / count(*) AS late_share,
       max(lag) / 86400000000.0 AS max_lag_days
FROM l GROUP BY month
