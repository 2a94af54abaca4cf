-- The history rows in the table `snapshots`, once for each default metric.
SELECT * FROM snapshots UNPIVOT INCLUDE NULLS ((uniques, total, average) FOR metric IN (
    (pageviews_uniques, pageviews_total, pageviews_average) AS 'pageviews',
    (ad_clicks_uniques, ad_clicks_total, ad_clicks_average) AS 'ad_clicks',
    (social_clicks_uniques, social_clicks_total, social_clicks_average) AS 'social_clicks',
    (search_clicks_uniques, search_clicks_total, search_clicks_average) AS 'search_clicks',
    (cpc_clicks_uniques, cpc_clicks_total, cpc_clicks_average) AS 'cpc_clicks',
    (spend_uniques, spend_total, spend_average) AS 'spend',
    (orders_count_uniques, orders_count_total, orders_count_average) AS 'orders_count',
    (email_sends_uniques, email_sends_total, email_sends_average) AS 'email_sends',
    (email_opens_uniques, email_opens_total, email_opens_average) AS 'email_opens'
))
