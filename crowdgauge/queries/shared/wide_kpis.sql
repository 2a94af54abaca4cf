-- The table `kpis`, which has one row per metric, with three columns per default metric instead.
PIVOT kpis ON metric IN (
    'pageviews', 'ad_clicks', 'social_clicks', 'search_clicks', 'cpc_clicks', 'spend',
    'orders_count', 'email_sends', 'email_opens'
) USING max(uniques) AS uniques, max(total) AS total, max(average) AS average
