-- Calendar price statistics and availability per listing, missing values as 0.
WITH v AS (SELECT listing_id, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value,
                  CASE available WHEN 't' THEN 1.0 WHEN 'f' THEN 0.0 END AS flag
           FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM calendar_days))
SELECT listing_id, coalesce(avg(price_value), 0) AS mean_price,
       coalesce(median(price_value), 0) AS median_price,
       coalesce(stddev_samp(price_value), 0) AS price_std_dev,
       coalesce(avg(flag), 0) AS avg_availability
FROM v GROUP BY listing_id
