WITH valid AS (
    SELECT msisdn,
        if(volte_drop_ratio BETWEEN 0 AND 1, volte_drop_ratio, NULL) AS volte,
        if(call_drop_ratio_2g BETWEEN 0 AND 1, call_drop_ratio_2g, NULL) AS voice,
        if(dl_throughput_4g >= 0, dl_throughput_4g, NULL) AS speed
    FROM ${subscriber_cx_profile}
),
scored AS (
    SELECT msisdn,
        if(volte IS NULL, NULL, (rank() OVER (ORDER BY volte DESC NULLS LAST) - 1) / count(volte) OVER ())
            AS volte_score,
        if(voice IS NULL, NULL, (rank() OVER (ORDER BY voice DESC NULLS LAST) - 1) / count(voice) OVER ())
            AS voice_2g_score,
        if(speed IS NULL, NULL, (rank() OVER (ORDER BY speed NULLS LAST) - 1) / count(speed) OVER ())
            AS throughput_score
    FROM valid
)
SELECT *, 100 * list_avg([volte_score, voice_2g_score, throughput_score]) AS experience_index FROM scored
