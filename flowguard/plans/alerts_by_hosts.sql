-- Alerts for one source and target pair.
SELECT * FROM alert_log WHERE src_ip = '10.66.3.14' AND dst_ip = '10.40.0.21'
