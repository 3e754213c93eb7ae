-- Haversine distance in km from each listing to (40.4168, -3.7038).
WITH a AS (SELECT id, pow(sin((radians(40.4168) - radians(latitude)) / 2), 2)
                      + cos(radians(latitude)) * cos(radians(40.4168))
                        * pow(sin((radians(-3.7038) - radians(longitude)) / 2), 2) AS a
           FROM listings)
SELECT id, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_to_center_km FROM a
