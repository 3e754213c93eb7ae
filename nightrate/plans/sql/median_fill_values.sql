-- Exact median and missing count of each median-filled column over kept listings.
WITH k AS (SELECT * FROM (SELECT *, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings))
           WHERE price_value < 200),
u AS (SELECT 'review_scores_rating' AS column_name, review_scores_rating AS v FROM k
      UNION ALL SELECT 'review_scores_cleanliness', review_scores_cleanliness FROM k
      UNION ALL SELECT 'review_scores_value', review_scores_value FROM k
      UNION ALL SELECT 'bedrooms', bedrooms FROM k
      UNION ALL SELECT 'beds', beds FROM k
      UNION ALL SELECT 'bathrooms', bathrooms FROM k
      UNION ALL SELECT 'host_total_listings_count', host_total_listings_count FROM k)
SELECT column_name, median(v) AS median, count(*) FILTER (WHERE v IS NULL) AS n_missing
FROM u GROUP BY column_name
