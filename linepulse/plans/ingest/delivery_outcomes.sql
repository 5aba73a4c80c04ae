-- Per delivery: what loads, how many tests and checks fail, and the size of its mart.
WITH loaded AS MATERIALIZED (
    SELECT run_date, source_name, cell, try_cast(cell[1] AS BIGINT) AS msisdn
    FROM ${parsed_lines} WHERE reason IS NULL
),
base AS (SELECT * FROM loaded WHERE source_name = 'subscribers'),
per_source AS (
    SELECT run_date, source_name, count(*) AS loaded_rows,
        CASE WHEN source_name <> 'complaints'
             THEN (count(msisdn) < count(*))::INTEGER + (count(DISTINCT msisdn) < count(msisdn))::INTEGER
             ELSE 0 END AS failed_tests,
        len([failed FOR failed IN [
            bool_or(source_name = 'subscribers' AND cell[3] NOT IN ('PP', 'PT')),
            bool_or(source_name = 'subscribers'
                AND cell[5] NOT IN ('Smartphone', 'Feature Phone', 'Tablet', 'IoT Device')),
            bool_or(source_name = 'subscribers' AND cell[6] NOT IN ('Mass', 'High Value', 'Youth', 'SOHO')),
            bool_or(source_name = 'complaints' AND cell[3] NOT IN ('Technical', 'Billing', 'Other')),
            bool_or(source_name IN ('complaints', 'churn_label') AND msisdn IS NOT NULL AND known IS NULL)
        ] IF failed]) AS failed_checks
    FROM loaded LEFT JOIN (SELECT DISTINCT run_date, msisdn, true AS known FROM base) USING (run_date, msisdn)
    GROUP BY run_date, source_name
),
mart AS (
    SELECT run_date, count(DISTINCT msisdn) AS total_subs
    FROM base
    LEFT JOIN (SELECT run_date, msisdn, coalesce(cell[2], cell[3], cell[4]) AS site_id
               FROM loaded WHERE source_name = 'device_location') USING (run_date, msisdn)
    LEFT JOIN (SELECT DISTINCT run_date, msisdn, true AS technical
               FROM loaded WHERE source_name = 'complaints' AND cell[3] = 'Technical') USING (run_date, msisdn)
    GROUP BY run_date, site_id, cell[5], cell[6], technical,
        [days FOR days IN [30, 60, 90, 180] IF try_cast(cell[2] AS DATE) - try_cast(cell[4] AS DATE) <= days]
)
SELECT run_date,
    6 - count(source_name) AS empty_sources,
    coalesce(sum(loaded_rows), 0)::BIGINT AS loaded_rows,
    coalesce(sum(failed_tests), 0)::BIGINT AS failed_tests,
    coalesce(sum(failed_checks), 0)::BIGINT AS failed_checks,
    (SELECT count(*) FROM mart WHERE mart.run_date = days.run_date) AS mart_rows,
    (SELECT sum(total_subs)::BIGINT FROM mart WHERE mart.run_date = days.run_date) AS total_subs
FROM (SELECT DISTINCT run_date FROM landing_lines) AS days LEFT JOIN per_source USING (run_date)
GROUP BY run_date
