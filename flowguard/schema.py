"""Column catalogue for bidirectional flow records.

A flow record has 82 columns. Each has a snake-case name (canonical here), an
optional display name used by some flow-meter CSV headers, and, for the 72
columns the classifier reads, a position in the feature vector.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 82 flow columns in the flow meter's output order, each as
# (snake-case name, display name or None when the meter has none).
FLOW_COLUMNS: tuple[tuple[str, str | None], ...] = (
    ("src_ip", "Src IP"),
    ("dst_ip", "Dst IP"),
    ("src_port", None),
    ("dst_port", "Dst Port"),
    ("protocol", "Protocol"),
    ("timestamp", "Timestamp"),
    ("flow_duration", "Flow Duration"),
    ("flow_byts_s", "Flow Byts/s"),
    ("flow_pkts_s", "Flow Pkts/s"),
    ("fwd_pkts_s", "Fwd Pkts/s"),
    ("bwd_pkts_s", "Bwd Pkts/s"),
    ("tot_fwd_pkts", "Tot Fwd Pkts"),
    ("tot_bwd_pkts", "Tot Bwd Pkts"),
    ("totlen_fwd_pkts", "TotLen Fwd Pkts"),
    ("totlen_bwd_pkts", "TotLen Bwd Pkts"),
    ("fwd_pkt_len_max", "Fwd Pkt Len Max"),
    ("fwd_pkt_len_min", "Fwd Pkt Len Min"),
    ("fwd_pkt_len_mean", "Fwd Pkt Len Mean"),
    ("fwd_pkt_len_std", "Fwd Pkt Len Std"),
    ("bwd_pkt_len_max", "Bwd Pkt Len Max"),
    ("bwd_pkt_len_min", "Bwd Pkt Len Min"),
    ("bwd_pkt_len_mean", "Bwd Pkt Len Mean"),
    ("bwd_pkt_len_std", "Bwd Pkt Len Std"),
    ("pkt_len_max", "Pkt Len Max"),
    ("pkt_len_min", "Pkt Len Min"),
    ("pkt_len_mean", "Pkt Len Mean"),
    ("pkt_len_std", "Pkt Len Std"),
    ("pkt_len_var", "Pkt Len Var"),
    ("fwd_header_len", "Fwd Header Len"),
    ("bwd_header_len", "Bwd Header Len"),
    ("fwd_seg_size_min", "Fwd Seg Size Min"),
    ("fwd_act_data_pkts", "Fwd Act Data Pkts"),
    ("flow_iat_mean", "Flow IAT Mean"),
    ("flow_iat_max", "Flow IAT Max"),
    ("flow_iat_min", "Flow IAT Min"),
    ("flow_iat_std", "Flow IAT Std"),
    ("fwd_iat_tot", "Fwd IAT Tot"),
    ("fwd_iat_max", "Fwd IAT Max"),
    ("fwd_iat_min", "Fwd IAT Min"),
    ("fwd_iat_mean", "Fwd IAT Mean"),
    ("fwd_iat_std", "Fwd IAT Std"),
    ("bwd_iat_tot", "Bwd IAT Tot"),
    ("bwd_iat_max", "Bwd IAT Max"),
    ("bwd_iat_min", "Bwd IAT Min"),
    ("bwd_iat_mean", "Bwd IAT Mean"),
    ("bwd_iat_std", "Bwd IAT Std"),
    ("fwd_psh_flags", "Fwd PSH Flags"),
    ("bwd_psh_flags", "Bwd PSH Flags"),
    ("fwd_urg_flags", "Fwd URG Flags"),
    ("bwd_urg_flags", "Bwd URG Flags"),
    ("fin_flag_cnt", "FIN Flag Cnt"),
    ("syn_flag_cnt", "SYN Flag Cnt"),
    ("rst_flag_cnt", "RST Flag Cnt"),
    ("psh_flag_cnt", "PSH Flag Cnt"),
    ("ack_flag_cnt", "ACK Flag Cnt"),
    ("urg_flag_cnt", "URG Flag Cnt"),
    ("ece_flag_cnt", "ECE Flag Cnt"),
    ("down_up_ratio", "Down/Up Ratio"),
    ("pkt_size_avg", "Pkt Size Avg"),
    ("init_fwd_win_byts", "Init Fwd Win Byts"),
    ("init_bwd_win_byts", "Init Bwd Win Byts"),
    ("active_max", "Active Max"),
    ("active_min", "Active Min"),
    ("active_mean", "Active Mean"),
    ("active_std", "Active Std"),
    ("idle_max", "Idle Max"),
    ("idle_min", "Idle Min"),
    ("idle_mean", "Idle Mean"),
    ("idle_std", "Idle Std"),
    ("fwd_byts_b_avg", "Fwd Byts/b Avg"),
    ("fwd_pkts_b_avg", "Fwd Pkts/b Avg"),
    ("bwd_byts_b_avg", "Bwd Byts/b Avg"),
    ("bwd_pkts_b_avg", "Bwd Pkts/b Avg"),
    ("fwd_blk_rate_avg", "Fwd Blk Rate Avg"),
    ("bwd_blk_rate_avg", "Bwd Blk Rate Avg"),
    ("fwd_seg_size_avg", "Fwd Seg Size Avg"),
    ("bwd_seg_size_avg", "Bwd Seg Size Avg"),
    ("cwr_flag_count", "CWE Flag Count"),
    ("subflow_fwd_pkts", "Subflow Fwd Pkts"),
    ("subflow_bwd_pkts", "Subflow Bwd Pkts"),
    ("subflow_fwd_byts", "Subflow Fwd Byts"),
    ("subflow_bwd_byts", "Subflow Bwd Byts"),
)

# The classifier's 72 input features in vector order, by snake-case name.
MODEL_FEATURES: tuple[str, ...] = (
    "dst_port", "protocol", "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts",
    "totlen_fwd_pkts", "totlen_bwd_pkts", "fwd_pkt_len_max", "fwd_pkt_len_min",
    "fwd_pkt_len_mean", "fwd_pkt_len_std", "bwd_pkt_len_max", "bwd_pkt_len_min",
    "bwd_pkt_len_mean", "bwd_pkt_len_std", "flow_byts_s", "flow_pkts_s",
    "flow_iat_mean", "flow_iat_std", "flow_iat_max", "flow_iat_min", "fwd_iat_tot",
    "fwd_iat_mean", "fwd_iat_std", "fwd_iat_max", "fwd_iat_min", "bwd_iat_tot",
    "bwd_iat_mean", "bwd_iat_std", "bwd_iat_max", "bwd_iat_min", "fwd_psh_flags",
    "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags", "fwd_header_len",
    "bwd_header_len", "fwd_pkts_s", "bwd_pkts_s", "pkt_len_min", "pkt_len_max",
    "pkt_len_mean", "pkt_len_std", "pkt_len_var", "fin_flag_cnt", "syn_flag_cnt",
    "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "urg_flag_cnt", "cwr_flag_count",
    "ece_flag_cnt", "down_up_ratio", "pkt_size_avg", "fwd_seg_size_avg",
    "fwd_byts_b_avg", "bwd_byts_b_avg", "subflow_fwd_pkts", "subflow_fwd_byts",
    "subflow_bwd_pkts", "subflow_bwd_byts", "init_fwd_win_byts", "init_bwd_win_byts",
    "fwd_act_data_pkts", "active_mean", "active_std", "active_max", "active_min",
    "idle_mean", "idle_std", "idle_max", "idle_min",
)

# Other spellings accepted for a canonical column on input.
ALIASES: dict[str, tuple[str, ...]] = {
    "cwr_flag_count": ("cwe_flag_count", "CWE Flag Count", "CWR Flag Count"),
}

SNAKE_NAMES: tuple[str, ...] = tuple(name for name, _ in FLOW_COLUMNS)
DISPLAY_NAMES: tuple[str, ...] = tuple(disp or name for name, disp in FLOW_COLUMNS)
DISPLAY_OF: dict[str, str] = {name: disp for name, disp in FLOW_COLUMNS if disp}
SNAKE_OF: dict[str, str] = {disp: name for name, disp in FLOW_COLUMNS if disp}

KEY_COLUMNS: tuple[str, ...] = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol", "timestamp")
# The 76 numeric measurements that follow the six key columns.
MEASUREMENTS: tuple[str, ...] = SNAKE_NAMES[6:]

STRING_COLUMNS = frozenset({"src_ip", "dst_ip", "timestamp"})
INT_COLUMNS = frozenset({"src_port", "dst_port", "protocol"})


def column_type(name: str) -> T.DataType:
    """Spark type we read a flow column as.

    Every measurement is a double, because fractional values and counters
    beyond 32 bits occur in columns that look integral in a sample. The event
    time stays text so that each accepted format can be tried in turn.
    """
    if name in STRING_COLUMNS:
        return T.StringType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


def flow_schema(names: tuple[str, ...] = SNAKE_NAMES) -> T.StructType:
    """The 82-column flow schema, all nullable, under the given names."""
    return T.StructType(
        [T.StructField(n, column_type(s), True) for n, s in zip(names, SNAKE_NAMES)]
    )


def feature_position(name: str) -> int:
    return MODEL_FEATURES.index(name)
