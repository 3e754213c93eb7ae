-- Every calendar row typed: flags as 1/0, prices parsed (unparseable text as null).
SELECT listing_id, date, CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS available,
       (SELECT CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END FROM (SELECT regexp_replace(regexp_replace(price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt)) AS price,
       (SELECT CASE WHEN pt IS NULL OR pt = '' OR pt IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') OR NOT regexp_full_match(pt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE CAST(pt AS DOUBLE) END FROM (SELECT regexp_replace(regexp_replace(adjusted_price, '[$,€]', '', 'g'), '^\s+|\s+$', '', 'g') AS pt)) AS adjusted_price,
       minimum_nights, maximum_nights
FROM calendar_days
