WITH sites AS (
    SELECT p_segment, site_id, count(*) AS subs, count(complained) AS technical_subs,
        count(complained) / count(*) AS complaint_rate
    FROM ${kept_subscribers} JOIN ${line_sites} USING (msisdn) LEFT JOIN ${recent_complainants} USING (msisdn)
    WHERE site_id IS NOT NULL AND p_segment IN ('Mass', 'High Value', 'Youth', 'SOHO')
    GROUP BY ALL
)
SELECT p_segment,
    (row_number() OVER (PARTITION BY p_segment ORDER BY complaint_rate DESC, subs DESC, site_id))::INTEGER
        AS site_rank,
    site_id, subs, technical_subs, complaint_rate
FROM sites
WHERE subs >= 5
QUALIFY site_rank <= 10
