"""Detection settings: class dictionary, rule thresholds and the rule table."""

from __future__ import annotations

from dataclasses import dataclass, field

# Class ids the classifier was trained with, as names. Used only for bare ids;
# a fitted model carries its own label order.
CLASS_NAMES: dict[int, str] = {
    0: "BENIGN",
    1: "DoS_Hulk",
    2: "PortScan",
    3: "DDoS",
    4: "DoS_GoldenEye",
    5: "FTP_Patator",
    6: "SSH_Patator",
    7: "DoS_slowloris",
    8: "DoS_Slowhttptest",
    9: "Bot",
    10: "Web_Attack_Brute_Force",
    11: "Web_Attack_XSS",
    12: "Web_Attack_SQL_Injection",
    13: "Infiltration",
    14: "Heartbleed",
    15: "DoS_UDP_Flood",
}

UNKNOWN = "UNKNOWN"
BENIGN = "BENIGN"

# Window vote counters and the predicted class each one counts, in rule order.
VOTE_COUNTERS: tuple[tuple[str, str], ...] = (
    ("bot_votes", "Bot"),
    ("web_bf_votes", "Web_Attack_Brute_Force"),
    ("web_xss_votes", "Web_Attack_XSS"),
    ("web_sql_votes", "Web_Attack_SQL_Injection"),
    ("infiltration_votes", "Infiltration"),
    ("heartbleed_votes", "Heartbleed"),
)

# Alert label ids written with each rule outcome. Id 1 is the rule's own
# high-rate label, unrelated to class 1 of the classifier.
RULE_LABEL_IDS: dict[str, int] = {
    "BENIGN": 0,
    "DoS_HighRate": 1,
    "PortScan": 2,
    "Bot": 9,
    "Web_Attack_Brute_Force": 10,
    "Web_Attack_XSS": 11,
    "Web_Attack_SQL_Injection": 12,
    "Infiltration": 13,
    "Heartbleed": 14,
}

SERVICE_COUNTERS = ("http_flows", "udp_flows", "ftp_flows", "ssh_flows")
VOTE_COLUMNS = tuple(name for name, _ in VOTE_COUNTERS)

SUMMARY_COLUMNS: tuple[str, ...] = (
    "window_start", "window_end", "src_ip", "dst_ip",
    "flow_count", "pkt_count", "unique_dst_ports",
    *SERVICE_COUNTERS,
)

# Columns of one alert row as the detector writes it, in table order.
ALERT_COLUMNS: tuple[str, ...] = (
    "window_start", "window_end", "src_ip", "dst_ip",
    "rule_label_id", "rule_attack_name",
    "flow_count", "pkt_count", "unique_dst_ports",
    *SERVICE_COUNTERS,
    *VOTE_COLUMNS,
)

# Columns of the stored alert log.
ALERT_LOG_COLUMNS: tuple[str, ...] = ("id", "batch_id", *ALERT_COLUMNS, "inserted_at")

# Alert columns that may never be NULL in the stored table.
ALERT_NOT_NULL: tuple[str, ...] = (
    "window_start", "window_end", "src_ip", "dst_ip",
    "rule_label_id", "rule_attack_name", "flow_count",
)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds of the ordered alert rules."""

    heartbleed_votes: int = 1
    infiltration_votes: int = 2
    web_votes: int = 5
    bot_votes: int = 5
    portscan_ports: int = 50
    dos_flows: int = 200
    dos_pkts: int = 1000


@dataclass(frozen=True)
class DetectionConfig:
    """Settings of one detection run."""

    window: str = "10 seconds"
    distinct: str = "approx"  # "approx" (HyperLogLog++) or "exact"
    thresholds: Thresholds = field(default_factory=Thresholds)
    target_roles: tuple[str, ...] = ("target",)
    watermark: str | None = None
