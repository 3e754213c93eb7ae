-- Per listing and month: days offered, share available, mean and max parsed price.
WITH v AS (SELECT listing_id, date_trunc('month', date) AS month, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value,
                  CASE available WHEN 't' THEN 1.0 WHEN 'f' THEN 0.0 END AS flag
           FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM calendar_days))
SELECT listing_id, CAST(month AS DATE) AS month, count(*) AS days, avg(flag) AS share_available,
       avg(price_value) AS mean_price, max(price_value) AS max_price
FROM v GROUP BY listing_id, month
