-- Each calendar row's parsed price and availability flag.
SELECT listing_id, date, CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END AS price_value,
       CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS available_flag
FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt FROM calendar_days)
