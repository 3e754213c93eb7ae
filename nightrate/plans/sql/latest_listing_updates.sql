-- Newest re-scrape per listing with the number of distinct scrape times.
WITH d AS (SELECT DISTINCT * FROM listing_updates),
n AS (SELECT listing_id, count(DISTINCT scraped_at) AS n_updates FROM d GROUP BY listing_id),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1)
SELECT l.listing_id, l.scraped_at, l.change_type, l.price, l.availability_30, l.availability_365,
       l.number_of_reviews, l.host_is_superhost, n.n_updates
FROM l JOIN n ON l.listing_id = n.listing_id
