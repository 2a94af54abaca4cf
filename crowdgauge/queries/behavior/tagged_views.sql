-- Page views with the campaign and medium in their URL.
SELECT *, nullif(regexp_extract(lower(url), '[?&]utm_campaign=([^&#]*)', 1), '') AS campaign,
    nullif(regexp_extract(lower(url), '[?&]utm_medium=([^&#]*)', 1), '') AS medium
FROM pageviews
WHERE contains(lower(url), 'utm_')
