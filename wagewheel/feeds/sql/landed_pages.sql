-- The distinct pages of both feeds; `records` is null unless the body is an array of objects.
WITH pages AS (
    SELECT 'couriers' AS feed, * FROM courier_pages
    UNION BY NAME
    SELECT 'deliveries' AS feed, * FROM delivery_pages
),
arrays AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'ARRAY' THEN body -> '$[*]' END AS items FROM pages
)
SELECT * EXCLUDE (body),
    CASE WHEN len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items)
        THEN len(items) END AS records
FROM arrays
