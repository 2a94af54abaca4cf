SELECT * EXCLUDE (loaded_at) FROM pageviews WHERE contains(lower(url), 'utm_') AND ${in_lookback}
