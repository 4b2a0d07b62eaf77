-- Port-scan and Heartbleed alerts, exact names.
SELECT * FROM alert_log WHERE rule_attack_name IN ('PortScan', 'Heartbleed')
