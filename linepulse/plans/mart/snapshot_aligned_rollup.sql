WITH report AS (SELECT DATE '2025-06-30' AS end_date)
SELECT * EXCLUDE (end_date) FROM ${rollup_for_report}
