-- Mean comment length in code points per listing over distinct reviews with comments.
SELECT listing_id, avg(length(comments)) AS avg_review_length
FROM (SELECT DISTINCT id, listing_id, comments FROM reviews) GROUP BY listing_id
