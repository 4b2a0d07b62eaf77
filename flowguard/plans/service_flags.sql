-- Service flags per flow; port tests ignore protocol and NULL counts as 0.
SELECT flow_id,
       coalesce(dst_port, 0) IN (80, 443, 8080) AS is_http,
       coalesce(protocol, 0) = 17 AS is_udp,
       coalesce(dst_port, 0) = 21 AS is_ftp,
       coalesce(dst_port, 0) = 22 AS is_ssh
FROM flow_records
