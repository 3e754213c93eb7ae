-- Per host: listings, listings under the cap, their mean price, superhost flag, neighbourhoods.
WITH v AS (SELECT host_id, host_is_superhost, neighbourhood_cleansed, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value
           FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings))
SELECT host_id, count(*) AS n_listings, count(*) FILTER (WHERE price_value < 200) AS n_kept,
       avg(CASE WHEN price_value < 200 THEN price_value END) AS mean_kept_price,
       max(CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END) = 1 AS is_superhost,
       count(DISTINCT neighbourhood_cleansed) AS n_neighbourhoods
FROM v GROUP BY host_id
