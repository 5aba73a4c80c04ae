WITH base AS (SELECT DISTINCT msisdn FROM subscribers WHERE msisdn IS NOT NULL),
mart AS (
    SELECT [sum(total_subs), sum(total_technical_complaints), sum(total_churned_users),
        sum(total_voice_traffic), sum(total_data_gb), sum(total_dl_4g_gb), sum(total_dl_5g_gb)] AS totals
    FROM ${cx_kpi_rollup}
),
controls AS (
    SELECT [
        (SELECT count(*) FROM base),
        (SELECT count(*) FROM base
         WHERE msisdn IN (SELECT msisdn FROM complaints WHERE sr_classification = 'Technical')),
        (SELECT count(*) FROM base WHERE msisdn IN (SELECT msisdn FROM churn_label)),
        (SELECT sum(voice_traffic) FROM subscribers),
        sum(data_traffic) / 8388608, sum(dl_traffic_4g) / 8388608, sum(dl_traffic_5g) / 8388608
    ] AS totals
    FROM network_data JOIN base USING (msisdn)
),
measures AS (
    SELECT unnest(['total_subs', 'total_technical_complaints', 'total_churned_users', 'total_voice_traffic',
            'total_data_gb', 'total_dl_4g_gb', 'total_dl_5g_gb']) AS measure,
        unnest([coalesce(total, 0) FOR total IN controls.totals]) AS source_total,
        unnest([coalesce(total, 0) FOR total IN mart.totals]) AS mart_total
    FROM controls POSITIONAL JOIN mart
)
SELECT *, abs(source_total - mart_total) <= 1e-9 * greatest(abs(source_total), abs(mart_total)) AS balanced
FROM measures
