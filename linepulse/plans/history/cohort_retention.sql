WITH records AS ${valid_subscriber_records},
followed AS (
    SELECT msisdn, date_trunc('month', line_subscription_date)::DATE AS cohort_month,
        unnest((SELECT list(DISTINCT dt) FROM records)) AS day
    FROM records WHERE dt = (SELECT min(dt) FROM records)
),
presence AS (
    SELECT cohort_month, day, dt IS NOT NULL AS present,
        bool_and(dt IS NOT NULL) OVER (PARTITION BY followed.msisdn ORDER BY day) AS unbroken
    FROM followed LEFT JOIN records ON records.msisdn = followed.msisdn AND dt = day
)
SELECT cohort_month, day AS dt,
    count(*) AS cohort_size,
    count(*) FILTER (present) AS present_subs,
    count(*) FILTER (unbroken) AS unbroken_subs,
    avg(present::INTEGER) AS retention
FROM presence
GROUP BY ALL
