-- Days from each listing's latest parsed review date to 2025-07-01.
SELECT listing_id,
       CAST(DATE '2025-07-01' - max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                         THEN TRY_CAST(date AS DATE) END) AS INTEGER) AS days_since_last_review
FROM reviews GROUP BY listing_id
