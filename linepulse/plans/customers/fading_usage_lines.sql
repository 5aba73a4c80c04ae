WITH reports AS (
    SELECT msisdn, dt, dt > DATE '2025-05-31' AS recent,
        CASE WHEN data_traffic >= 0 THEN data_traffic / 8388608 END AS gb
    FROM ${valid_data_records} WHERE dt BETWEEN DATE '2025-05-02' AND DATE '2025-06-30'
), usage AS (
    SELECT msisdn, max(dt) AS last_dt,
        CASE WHEN count(gb) FILTER (NOT recent) >= 3 THEN avg(gb) FILTER (NOT recent) END AS earlier_gb,
        CASE WHEN count(gb) FILTER (recent) >= 3 THEN avg(gb) FILTER (recent) END AS recent_gb,
        count(*) FILTER (NOT recent) AS earlier_reports, count(*) FILTER (recent) AS recent_reports
    FROM reports GROUP BY msisdn
)
SELECT msisdn, p_segment, arpu, CASE WHEN recent_reports = 0 THEN 'silent' ELSE 'fading' END AS status,
    earlier_gb, recent_gb, earlier_reports, recent_reports, last_dt,
    msisdn IN (SELECT msisdn FROM ${recent_complainants}) AS technical
FROM ${kept_subscribers} JOIN usage USING (msisdn) ANTI JOIN churn_label USING (msisdn)
WHERE earlier_gb > 0 AND (recent_reports = 0 OR recent_gb < 0.25 * earlier_gb)
