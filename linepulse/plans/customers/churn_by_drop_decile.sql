WITH banded AS (
    SELECT *,
        if(ratio IS NULL, 0,
           10 * (row_number() OVER (ORDER BY ratio NULLS LAST, msisdn) - 1) // greatest(count(ratio) OVER (), 1)
           + 1)::INTEGER AS decile
    FROM (SELECT *, if(volte_drop_ratio BETWEEN 0 AND 1, volte_drop_ratio, NULL) AS ratio
          FROM ${subscriber_cx_profile})
)
SELECT decile, count(*) AS subs, min(ratio) AS min_drop_ratio, max(ratio) AS max_drop_ratio,
    avg(churned::INTEGER) AS churn_rate, avg(sign(technical_tickets)) AS complaint_rate
FROM banded
GROUP BY decile
