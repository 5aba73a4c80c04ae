WITH published AS (
    SELECT DISTINCT ON (msisdn, dt) * FROM network_data_history
    WHERE loaded_at::DATE - dt <= 1 ORDER BY record_id DESC
)
SELECT dt,
    count(published.record_id) AS first_lines,
    count(*) AS final_lines,
    count(*) FILTER (published.record_id <> restated.record_id) AS replaced_lines,
    sum(published.data_traffic) / 8388608 AS first_data_gb,
    sum(restated.data_traffic) / 8388608 AS final_data_gb
FROM ${valid_data_records} AS restated LEFT JOIN published USING (msisdn, dt)
GROUP BY dt
