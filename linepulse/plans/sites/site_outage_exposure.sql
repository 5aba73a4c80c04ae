WITH outages AS (
    SELECT site_id, min(dt) AS first_dt, max(dt) AS last_dt, max(complainants) AS peak_complainants
    FROM (
        SELECT *, dt - (row_number() OVER (PARTITION BY site_id ORDER BY dt))::INT AS run FROM ${site_complaint_spikes}
    )
    GROUP BY site_id, run
)
SELECT site_id, first_dt, last_dt, peak_complainants, count(msisdn) AS exposed_subs,
    count(*) FILTER (p_segment = 'High Value') AS exposed_high_value_subs,
    coalesce(sum(arpu) FILTER (arpu > 0), 0) AS exposed_revenue
FROM outages
LEFT JOIN (SELECT * FROM ${kept_subscribers} JOIN ${kept_locations} USING (msisdn))
    ON site_id IN (h09toh16_site, h17toh00_site, h01toh08_site)
GROUP BY ALL
