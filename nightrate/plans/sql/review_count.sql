-- Distinct review ids per listing, comment-less reviews included.
SELECT listing_id, count(DISTINCT id) AS review_count FROM reviews GROUP BY listing_id
