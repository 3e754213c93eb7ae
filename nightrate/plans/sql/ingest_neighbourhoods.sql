-- The neighbourhood dimension without null names.
SELECT neighbourhood, neighbourhood_group FROM neighbourhoods WHERE neighbourhood IS NOT NULL
