WITH priced AS (
    SELECT site_id, churned, complained AND NOT churned AS at_risk,
        if(abs(arpu) BETWEEN 1e-3 AND 1e12 AND abs(arpu) < 1e12, arpu, 0)::VARCHAR::DECIMAL(18, 2) AS revenue
    FROM ${subscriber_cx_profile} LEFT JOIN ${recent_complainants} USING (msisdn)
)
SELECT site_id,
    count(*) AS subs,
    count(*) FILTER (churned) AS lost_subs,
    count(*) FILTER (at_risk) AS at_risk_subs,
    sum(revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(if(churned, revenue, 0))::DECIMAL(28, 2) AS lost_revenue,
    sum(if(at_risk, revenue, 0))::DECIMAL(28, 2) AS at_risk_revenue
FROM priced
GROUP BY site_id
