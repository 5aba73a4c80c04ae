WITH rates AS (
    SELECT p_segment,
        CASE WHEN technical_tickets > 0 THEN 'technical' WHEN tickets > 0 THEN 'non_technical'
             ELSE 'none' END AS complaint_group,
        count(*) AS subs, count(*) FILTER (churned) AS churned_subs, avg(churned::INTEGER) AS churn_rate
    FROM ${subscriber_cx_profile} GROUP BY ALL
)
SELECT rates.*, rates.churn_rate / nullif(quiet.churn_rate, 0) AS lift
FROM rates
LEFT JOIN rates AS quiet
    ON quiet.p_segment IS NOT DISTINCT FROM rates.p_segment AND quiet.complaint_group = 'none'
