SELECT DISTINCT msisdn, days.dt AS complaint_dt, record_id, reports.dt AS measured_dt, call_drop_ratio_2g
FROM (SELECT DISTINCT * FROM ${technical_tickets}) AS days JOIN ${poor_reports} AS reports USING (msisdn)
WHERE days.dt - reports.dt BETWEEN 0 AND 3
