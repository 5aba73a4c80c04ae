-- Each two successive snapshots of the subscriber history.
SELECT lag(dt) OVER (ORDER BY dt) AS from_dt, dt AS to_dt
FROM (SELECT DISTINCT dt FROM ${valid_subscriber_records})
QUALIFY from_dt IS NOT NULL
