-- One typed row per distinct review id.
SELECT DISTINCT id, listing_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS review_date,
       reviewer_id, comments
FROM reviews
