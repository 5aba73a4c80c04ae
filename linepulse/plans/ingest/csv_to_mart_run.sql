WITH loaded AS MATERIALIZED (
    SELECT source_name, cell, try_cast(cell[1] AS BIGINT) AS msisdn, try_cast(cell AS DOUBLE[]) AS number
    FROM ${parsed_lines}
    WHERE reason IS NULL AND run_date = (SELECT max(run_date) FROM landing_lines)
),
subscribers AS (
    SELECT msisdn, try_cast(cell[2] AS DATE) AS dt, try_cast(cell[4] AS DATE) AS line_subscription_date,
        cell[5] AS screen_type, cell[6] AS p_segment, number[7] AS arpu, number[8] AS voice_traffic,
        number[9] AS volte_success_ratio, number[10] AS volte_drop_ratio
    FROM loaded WHERE source_name = 'subscribers'
),
device_location AS (
    SELECT msisdn, cell[2] AS h09toh16_site, cell[3] AS h17toh00_site, cell[4] AS h01toh08_site
    FROM loaded WHERE source_name = 'device_location'
),
network_voice AS (
    SELECT msisdn, number[3] AS call_success_ratio_2g, number[4] AS call_drop_ratio_2g
    FROM loaded WHERE source_name = 'network_voice'
),
network_data AS (
    SELECT msisdn, number[3] AS data_traffic, number[4] AS dl_traffic_4g, number[5] AS dl_traffic_5g,
        number[6] AS dl_throughput_4g, number[7] AS dl_throughput_5g
    FROM loaded WHERE source_name = 'network_data'
),
complaints AS (SELECT msisdn, cell[3] AS sr_classification FROM loaded WHERE source_name = 'complaints'),
churn_label AS (SELECT msisdn FROM loaded WHERE source_name = 'churn_label')
SELECT * FROM ${cx_kpi_rollup} WHERE (SELECT count(DISTINCT source_name) FROM loaded) = 6
