SELECT source_name, msisdn, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt,
    EXISTS (SELECT 1 FROM subscriber_history AS history WHERE history.msisdn = child.msisdn)
        AS known_in_history
FROM ${source_keys} AS child ANTI JOIN subscribers USING (msisdn)
WHERE msisdn IS NOT NULL
GROUP BY source_name, msisdn
