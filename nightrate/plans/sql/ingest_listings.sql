-- Listings with an id and a parseable (or missing) price, typed; the rest are quarantined.
WITH s AS (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings),
v AS (SELECT *, pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') AS missing,
             regexp_full_match(coalesce(pt, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS numeric FROM s)
SELECT id, name, host_id, last_scraped, accommodates, CASE WHEN missing THEN NULL ELSE CAST(pt AS DOUBLE) END AS price,
       CASE host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS host_is_superhost,
       room_type, property_type, neighbourhood_cleansed, latitude, longitude, bedrooms, bathrooms, beds,
       minimum_nights, maximum_nights, availability_30, availability_365, number_of_reviews, reviews_per_month,
       review_scores_rating, review_scores_cleanliness, review_scores_value, host_total_listings_count, description
FROM v WHERE id IS NOT NULL AND (missing OR numeric)
