SELECT DISTINCT * FROM kpi_history
WHERE contains(lower(ps_name), 'ml_')
    AND folder_name IN ('RFM Segments', 'NBA Offers', 'Next Season', 'Split Tests')
    AND (regexp_matches(lower(segment_name), 'buyers|browsers|readers|regulars')
        OR right(lower(segment_name), 2) IN (' a', ' b'))
    AND event_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-24'
