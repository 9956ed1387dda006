WITH showings AS (
    SELECT shown.*, plan, count(*) OVER (PARTITION BY ad_id, shown.user_id) AS frequency
    FROM {{silver_ad_impressions}} AS shown
    LEFT JOIN {{user_versions}} AS account ON account.user_id = shown.user_id
        AND shown_at::DATE BETWEEN effective_date AND coalesce(expiry_date, 'infinity')
)
SELECT
    ad_id, sponsor, count(impression_id) AS impressions, count(*) FILTER (is_clicked) AS click_count,
    count(DISTINCT user_id) AS reach, coalesce(max(frequency), 0) AS max_frequency,
    count(*) FILTER (shown_at::DATE < start_date OR shown_at::DATE > end_date) AS outside_dates,
    count(*) FILTER (plan = 'premium') AS to_premium,
    100 * click_count / nullif(impressions, 0) AS ctr
FROM {{silver_ads}}
LEFT JOIN showings USING (ad_id)
GROUP BY ad_id, sponsor
