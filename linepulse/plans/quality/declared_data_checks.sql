WITH base AS (SELECT DISTINCT msisdn FROM subscribers),
checks AS (
    SELECT check_no, 'accepted_values' AS check_type, NULL::VARCHAR AS check_name, column_name,
        count(accepted) AS checked_rows, count(*) FILTER (NOT list_contains(accepted, cell)) AS failing_rows
    FROM (VALUES (1, 'line_type'), (2, 'screen_type'), (3, 'p_segment'), (4, 'sr_classification'))
        AS declared (check_no, column_name)
    LEFT JOIN ${category_cells} USING (column_name)
    GROUP BY check_no, column_name
    UNION ALL
    SELECT 5, 'relationships', 'churn_msisdn_exists_in_subscribers', 'msisdn',
        count(*), count(churn_label.msisdn) - count(base.msisdn)
    FROM churn_label LEFT JOIN base USING (msisdn)
    UNION ALL
    SELECT 6, 'relationships', 'complaint_msisdn_exists_in_subscribers', 'msisdn',
        count(*), count(complaints.msisdn) - count(base.msisdn)
    FROM complaints LEFT JOIN base USING (msisdn)
    UNION ALL
    SELECT 7, 'not_null', NULL, 'total_subs', count(*), count(*) - count(total_subs) FROM ${cx_kpi_rollup}
)
SELECT *, failing_rows = 0 AS passed FROM checks
