WITH network_data AS (SELECT DISTINCT ON (msisdn) * FROM ${valid_data_records} ORDER BY dt DESC)
SELECT * FROM ${cx_kpi_rollup}
