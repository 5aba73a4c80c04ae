(WITH report AS (SELECT DATE '2025-05-01' AS end_date) SELECT * FROM ${rollup_for_report})
UNION ALL
(WITH report AS (SELECT DATE '2025-05-31' AS end_date) SELECT * FROM ${rollup_for_report})
UNION ALL
(WITH report AS (SELECT DATE '2025-06-30' AS end_date) SELECT * FROM ${rollup_for_report})
