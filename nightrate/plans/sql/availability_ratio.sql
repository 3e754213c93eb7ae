-- Share of a listing's calendar rows flagged 't' among rows flagged 't' or 'f'.
SELECT listing_id, avg(CASE available WHEN 't' THEN 1.0 WHEN 'f' THEN 0.0 END) AS avg_availability
FROM calendar_days GROUP BY listing_id
