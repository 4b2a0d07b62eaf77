-- TCP and UDP packets to or from a monitored target or the broker.
WITH h AS (SELECT host_ip FROM protected_hosts WHERE role IN ('target', 'broker') AND monitored)
SELECT packet_id, capture_file, ts_us, src_ip, dst_ip, src_port, dst_port, protocol, header_len,
       payload_len, tcp_flags, tcp_window
FROM captured_packets
WHERE protocol IN (6, 17) AND (src_ip IN (SELECT host_ip FROM h) OR dst_ip IN (SELECT host_ip FROM h))
