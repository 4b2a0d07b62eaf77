-- Alerts whose window overlaps [2026-03-05, 2026-03-06) UTC.
SELECT * FROM alert_log
WHERE window_start < TIMESTAMPTZ '2026-03-06 00:00:00+00' AND window_end > TIMESTAMPTZ '2026-03-05 00:00:00+00'
