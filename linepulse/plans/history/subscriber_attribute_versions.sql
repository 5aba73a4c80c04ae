WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY msisdn ORDER BY dt)
        - row_number() OVER (PARTITION BY msisdn, line_type, screen_type, p_segment ORDER BY dt) AS island
    FROM ${valid_subscriber_records}
),
versions AS (
    SELECT msisdn, line_type, screen_type, p_segment, island, min(dt) AS valid_from, count(*) AS snapshots
    FROM numbered GROUP BY ALL
)
SELECT msisdn, (row_number() OVER line)::INTEGER AS version_no, line_type, screen_type, p_segment,
    valid_from, lead(valid_from) OVER line AS valid_to, snapshots
FROM versions
WINDOW line AS (PARTITION BY msisdn ORDER BY valid_from)
