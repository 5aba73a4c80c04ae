SELECT line_type, tenure_bucket,
    count(*) AS subs,
    count(*) - count(tenure_days) AS unknown_tenure_subs,
    count(*) FILTER (tenure_days < 0) AS negative_tenure_subs,
    avg(tenure_days) AS avg_tenure_days,
    avg(arpu) AS avg_arpu,
    count(*) FILTER (churned) AS churned_subs,
    avg(churned::INTEGER) AS churn_rate
FROM ${subscriber_cx_profile}
JOIN ${tenure_buckets} ON coalesce(tenure_days, 1e9) BETWEEN fewest_days AND most_days
GROUP BY ALL
