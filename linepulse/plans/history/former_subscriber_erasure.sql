WITH due AS MATERIALIZED (
    SELECT msisdn FROM churn_label WHERE msisdn IS NOT NULL AND dt < DATE '2025-05-31'
    EXCEPT SELECT msisdn FROM subscriber_history WHERE dt = (SELECT max(dt) FROM subscriber_history)
), keyed AS (
    SELECT 'subscribers' AS table_name, msisdn FROM subscribers
    UNION ALL SELECT 'device_location', msisdn FROM device_location
    UNION ALL SELECT 'network_voice', msisdn FROM network_voice
    UNION ALL SELECT 'network_data', msisdn FROM network_data
    UNION ALL SELECT 'complaints', msisdn FROM complaints
    UNION ALL SELECT 'churn_label', msisdn FROM churn_label
    UNION ALL SELECT 'subscriber_history', msisdn FROM subscriber_history
    UNION ALL SELECT 'network_voice_history', msisdn FROM network_voice_history
    UNION ALL SELECT 'network_data_history', msisdn FROM network_data_history
), mentions AS MATERIALIZED (
    SELECT * FROM (
        SELECT file_name, line_no, unnest(regexp_extract_all(line_text, '[0-9]+')) AS digits
        FROM landing_lines WHERE line_no > 1
    ) JOIN due ON digits = msisdn::VARCHAR
), mart_before AS MATERIALIZED ${cx_kpi_rollup},
mart_after AS MATERIALIZED (
    WITH subscribers AS (FROM main.subscribers ANTI JOIN due USING (msisdn)),
        device_location AS (FROM main.device_location ANTI JOIN due USING (msisdn)),
        network_voice AS (FROM main.network_voice ANTI JOIN due USING (msisdn)),
        network_data AS (FROM main.network_data ANTI JOIN due USING (msisdn)),
        complaints AS (FROM main.complaints ANTI JOIN due USING (msisdn)),
        churn_label AS (FROM main.churn_label ANTI JOIN due USING (msisdn))
    SELECT * FROM ${cx_kpi_rollup}
)
SELECT name AS table_name, count(table_name) AS rows_before, count(table_name) - count(due.msisdn) AS rows_after,
    count(DISTINCT due.msisdn) AS erased_msisdns
FROM unnest([
    'subscribers', 'device_location', 'network_voice', 'network_data', 'complaints', 'churn_label',
    'subscriber_history', 'network_voice_history', 'network_data_history'
]) AS names(name)
LEFT JOIN keyed ON table_name = name LEFT JOIN due USING (msisdn)
GROUP BY name
UNION ALL
SELECT 'landing_lines', count(*), count(*) - (SELECT count(DISTINCT (file_name, line_no)) FROM mentions),
    (SELECT count(DISTINCT msisdn) FROM mentions)
FROM landing_lines
UNION ALL
SELECT 'mart_cx_kpi_rollup', count(*), (SELECT count(*) FROM mart_after),
    (coalesce(sum(total_subs), 0) - (SELECT coalesce(sum(total_subs), 0) FROM mart_after))::BIGINT
FROM mart_before
