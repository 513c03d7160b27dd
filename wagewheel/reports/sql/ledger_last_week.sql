-- The settlements of the last seven days.
-- uses last_week_times as dm_timestamps
-- uses courier_ledger
SELECT *, (SELECT max(window_start) FROM dm_timestamps) AS window_start FROM courier_ledger
