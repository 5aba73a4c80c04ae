WITH stages AS (
    SELECT run_date,
        unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['load', 'models', 'tests', 'checks']) AS stage,
        unnest([empty_sources, 0, failed_tests, failed_checks]) AS found,
        unnest([loaded_rows, mart_rows, NULL, NULL]) AS written
    FROM ${delivery_outcomes}
),
ordered AS (SELECT *, sum(found) OVER (PARTITION BY run_date ORDER BY stage_no) = found AS ran FROM stages)
SELECT run_date, stage_no, stage,
    CASE WHEN NOT ran THEN 'skipped' WHEN found > 0 THEN 'failed' ELSE 'passed' END AS status,
    CASE WHEN ran THEN found END AS failures,
    CASE WHEN ran THEN written END AS rows_written
FROM ordered
