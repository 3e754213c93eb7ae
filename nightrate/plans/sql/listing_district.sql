-- Each listing's district by exact neighbourhood lookup.
SELECT l.id, l.neighbourhood_cleansed, n.neighbourhood_group
FROM listings l LEFT JOIN neighbourhoods n ON l.neighbourhood_cleansed = n.neighbourhood
