WITH earlier AS (
    WITH complaints AS (SELECT * FROM complaints WHERE dt < DATE '2025-06-16')
    SELECT * FROM ${cx_kpi_rollup}
),
compared AS (
    SELECT site_id, screen_type, p_segment, sr_classification, tenure_bucket,
        max(total_subs) FILTER (NOT is_after) AS subs_before,
        max(total_subs) FILTER (is_after) AS subs_after,
        max(avg_arpu) FILTER (is_after) AS avg_arpu_after,
        max(total_data_gb) FILTER (is_after) AS total_data_gb_after
    FROM (SELECT *, false AS is_after FROM earlier UNION ALL SELECT *, true FROM ${cx_kpi_rollup})
    GROUP BY ALL
)
SELECT site_id, screen_type, p_segment, sr_classification, tenure_bucket,
    CASE WHEN subs_before IS NULL THEN 'inserted' WHEN subs_after IS NULL THEN 'deleted'
         ELSE 'updated' END AS change,
    subs_before, subs_after, avg_arpu_after, total_data_gb_after
FROM compared
WHERE subs_before IS DISTINCT FROM subs_after
