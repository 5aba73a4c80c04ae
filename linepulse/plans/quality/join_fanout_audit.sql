WITH sides AS (
    SELECT source_name AS right_side, msisdn FROM ${source_keys}
    UNION ALL SELECT 'technical_tickets', msisdn FROM complaints WHERE sr_classification = 'Technical'
    UNION ALL
    SELECT DISTINCT 'technical_complainants', msisdn FROM complaints WHERE sr_classification = 'Technical'
),
audited AS (
    SELECT unnest(['device_location', 'network_voice', 'network_data', 'churn_label', 'complaints',
        'technical_tickets', 'technical_complainants']) AS right_side
),
base AS (SELECT msisdn, voice_traffic, unnest((SELECT list(right_side) FROM audited)) AS right_side FROM subscribers),
matched AS (
    SELECT right_side, voice_traffic,
        (SELECT count(*) FROM sides WHERE sides.right_side = base.right_side AND sides.msisdn = base.msisdn)
            AS matches
    FROM base
),
joined AS (
    SELECT right_side, count(*) AS size, sum(voice_traffic) AS voice
    FROM base LEFT JOIN sides USING (right_side, msisdn) GROUP BY ALL
)
SELECT right_side,
    count(matches) AS base_rows,
    count(*) FILTER (matches > 0) AS matched_rows,
    coalesce(any_value(size), 0) AS joined_rows,
    coalesce(max(matches), 0) AS max_matches,
    sum(voice_traffic) AS base_voice_traffic,
    any_value(voice) AS joined_voice_traffic
FROM audited LEFT JOIN matched USING (right_side) LEFT JOIN joined USING (right_side)
GROUP BY ALL
