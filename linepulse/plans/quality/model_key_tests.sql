WITH keys AS (SELECT source_name, msisdn, count(*) AS copies FROM ${source_keys} GROUP BY ALL),
models AS (
    SELECT 'stg_' || replace(source_name, 'churn_label', 'churn') AS model_name,
        count(msisdn) FILTER (copies > 1) AS repeated,
        coalesce(max(copies) FILTER (msisdn IS NULL), 0) AS absent
    FROM (SELECT DISTINCT source_name FROM ${declared_columns} WHERE source_name <> 'complaints')
    LEFT JOIN keys USING (source_name)
    GROUP BY ALL
),
tests AS (
    SELECT model_name, 'unique' AS test_type, 'msisdn' AS column_name, repeated AS failures FROM models
    UNION ALL SELECT model_name, 'not_null', 'msisdn', absent FROM models
    UNION ALL SELECT 'mart_cx_kpi_rollup', 'not_null', 'total_subs', count(*) - count(total_subs)
    FROM ${cx_kpi_rollup}
)
SELECT *, failures = 0 AS passed FROM tests
