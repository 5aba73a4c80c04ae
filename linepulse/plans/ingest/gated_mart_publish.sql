WITH runs AS MATERIALIZED (
    SELECT *, empty_sources + failed_tests + failed_checks = 0 AS published FROM ${delivery_outcomes}
)
SELECT runs.run_date,
    runs.empty_sources::INTEGER AS empty_sources,
    (runs.failed_tests + runs.failed_checks)::INTEGER AS failed_checks,
    runs.published,
    live.run_date AS live_run_date,
    live.mart_rows AS live_rows,
    live.total_subs AS live_total_subs
FROM runs ASOF LEFT JOIN (SELECT * FROM runs WHERE published) AS live ON runs.run_date >= live.run_date
