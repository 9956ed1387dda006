SELECT
    shown_at::DATE AS process_date, ad_id,
    count(*) AS total_impressions, count(*) FILTER (is_clicked) AS total_clicks,
    {{half_even_mean is_clicked::INT * 10000}} / 100 AS ctr
FROM {{silver_ad_impressions}}
GROUP BY ALL
