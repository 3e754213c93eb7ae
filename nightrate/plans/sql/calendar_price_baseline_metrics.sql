-- Listing price against its calendar median price: n, MAE, RMSE, R² per split and overall.
WITH v AS (SELECT listing_id, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM calendar_days)),
m AS (SELECT listing_id, median(price_value) AS median_price FROM v GROUP BY listing_id),
k AS (SELECT * FROM (SELECT id, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM listings))
      WHERE price_value < 200),
pairs AS (SELECT k.id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(k.id AS VARCHAR)), 1, 8)) AS BIGINT)
                             < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split,
                 k.price_value AS label, m.median_price AS prediction
          FROM k JOIN m ON k.id = m.listing_id WHERE m.median_price IS NOT NULL),
s AS (SELECT split, label, prediction FROM pairs UNION ALL SELECT 'all', label, prediction FROM pairs)
SELECT split, count(*) AS n, avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       1 - avg((prediction - label) * (prediction - label)) / nullif(var_pop(label), 0) AS r2
FROM s GROUP BY split
