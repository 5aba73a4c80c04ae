WITH records AS (
    SELECT *, max(dt) OVER (PARTITION BY msisdn) AS last_dt FROM ${valid_subscriber_records}
), ages AS (
    SELECT line_type, ((dt - line_subscription_date) // 30)::INT AS tenure_month,
        sum(to_dt - dt) / 30 AS months_watched, count(*) FILTER (dt = last_dt) AS leavers
    FROM records JOIN ${snapshot_steps} ON dt = from_dt
    WHERE dt >= line_subscription_date AND to_dt IS NOT NULL GROUP BY 1, 2
)
SELECT *, leavers / months_watched AS leave_rate,
    exp(-sum(leavers / months_watched) OVER (PARTITION BY line_type ORDER BY tenure_month)) AS survival
FROM ages
