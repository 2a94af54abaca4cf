-- One row per active profile with one column per default metric.
PIVOT (${profile_values}) ON metric IN (
    'pageviews', 'ad_clicks', 'social_clicks', 'search_clicks', 'cpc_clicks', 'spend',
    'orders_count', 'email_sends', 'email_opens'
) USING max(value)
