-- Runs of equal names in each courier's payloads.
-- uses checked_couriers
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY courier_key ORDER BY update_ts, object_value) AS n,
        row_number() OVER (PARTITION BY courier_key, courier_name ORDER BY update_ts, object_value)
            AS n_of_name
    FROM checked_couriers
    WHERE reason IS NULL
),
versions AS (
    SELECT courier_key, courier_name, min(n) AS n, count(*) AS payloads, max(update_ts) AS last_seen
    FROM numbered
    GROUP BY courier_key, courier_name, n - n_of_name
)
SELECT courier_key, (row_number() OVER history)::INT AS version_no, courier_name, payloads,
    lag(last_seen) OVER history AS previous_last_seen, last_seen,
    lead(n) OVER history IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY courier_key ORDER BY n)
