WITH accepted AS ${accepted_subscribers},
judged AS (
    SELECT source_name, msisdn,
        CASE
            WHEN msisdn IS NULL THEN 'null_key'
            WHEN source_name <> 'complaints' AND count(DISTINCT content) OVER line > 1 THEN 'conflicting_key'
            WHEN source_name <> 'complaints' AND row_number() OVER line > 1 THEN 'repeated_row'
            WHEN source_name = 'subscribers' AND msisdn NOT IN (SELECT msisdn FROM accepted)
                THEN 'unaccepted_value'
            WHEN (content ->> 'sr_classification') NOT IN ('Technical', 'Billing', 'Other')
                THEN 'unaccepted_value'
            WHEN source_name IN ('complaints', 'churn_label') AND msisdn NOT IN (SELECT msisdn FROM accepted)
                THEN 'orphan'
            ELSE 'kept'
        END AS outcome
    FROM ${source_keys}
    WINDOW line AS (PARTITION BY source_name, msisdn)
)
SELECT source_name, outcome, count(*) AS row_count, count(DISTINCT msisdn) AS msisdns FROM judged GROUP BY ALL
