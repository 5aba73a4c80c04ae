WITH profiles AS (
    SELECT *, CASE WHEN technical_tickets > 0 THEN 'Technical' END AS sr_classification,
        CASE WHEN tenure_days <= 30 THEN 'Less than 1 Month' WHEN tenure_days <= 60 THEN 'Less than 2 Months'
             WHEN tenure_days <= 90 THEN 'Less than 3 Months' WHEN tenure_days <= 180 THEN 'Less than 6 Months'
             ELSE 'Greater than 6 Months' END AS tenure_bucket
    FROM ${subscriber_cx_profile}
), first_step AS (
    SELECT *,
        count(*) OVER (PARTITION BY site_id, screen_type, p_segment, sr_classification, tenure_bucket) < 10 AS once
    FROM profiles
), second_step AS (
    SELECT *, once AND count(*) OVER (PARTITION BY once, site_id, screen_type, p_segment) < 10 AS twice FROM first_step
), third_step AS (
    SELECT *, twice AND count(*) OVER (PARTITION BY twice, site_id) < 10 AS thrice FROM second_step
)
SELECT once::INT + twice::INT + thrice::INT AS pooling_level, if(thrice, NULL, site_id) AS site_id,
    if(twice, NULL, screen_type) AS screen_type, if(twice, NULL, p_segment) AS p_segment,
    if(once, NULL, sr_classification) AS sr_classification, if(once, NULL, tenure_bucket) AS tenure_bucket,
    count(*) AS subs,
    if(subs >= 10, count(*) FILTER (technical_tickets > 0), NULL) AS technical_subs,
    if(subs >= 10, count(*) FILTER (churned), NULL) AS churned_subs,
    if(subs >= 10, avg(arpu), NULL) AS avg_arpu,
    if(subs >= 10, avg(dl_throughput_4g), NULL) AS avg_dl_throughput_4g,
    if(subs >= 10, sum(data_gb), NULL) AS total_data_gb
FROM third_step GROUP BY 1, 2, 3, 4, 5, 6
