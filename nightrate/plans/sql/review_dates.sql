-- Per distinct review: parsed date, days before 2025-07-01 and comment length.
WITH r AS (SELECT DISTINCT id, listing_id, date, comments FROM reviews),
d AS (SELECT id, listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 THEN TRY_CAST(date AS DATE) END AS review_date, comments FROM r)
SELECT id, listing_id, review_date, CAST(DATE '2025-07-01' - review_date AS INTEGER) AS days_since,
       CAST(length(comments) AS INTEGER) AS comment_length
FROM d
