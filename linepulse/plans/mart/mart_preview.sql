SELECT * FROM ${cx_kpi_rollup}
ORDER BY site_id NULLS LAST, screen_type NULLS LAST, p_segment NULLS LAST, sr_classification NULLS LAST,
    tenure_bucket
LIMIT 10
