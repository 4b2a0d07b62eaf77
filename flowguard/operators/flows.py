"""Packets to bidirectional flow records.

Packets with the same protocol and the same unordered pair of (address, port)
endpoints belong to one conversation; a gap longer than the idle timeout
starts a new flow. The sender of a flow's first packet is its source.

Packets are scanned and shuffled once. They are dealt by conversation and a
short slice of time, and each slice becomes one segment: its first and last
packet, counts and sums per side, and the payload runs that are still open at
its two ends. A slice is shorter than every gap that ends a flow or a period,
so all such gaps lie between segments. The segments of a conversation, at most
one per slice however many packets it has, are then merged in order. A burst is
spread over as many tasks as it has slices.

Times are microseconds, rates per second, lengths payload bytes; deviations
are population deviations; an empty set or a zero divisor gives 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.schema import SNAKE_NAMES

US = 1_000_000
FLOW_KEY = ("src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp")


@dataclass(frozen=True)
class FlowSettings:
    """Flow assembly parameters (all times in microseconds)."""

    idle_timeout_us: int = 120 * US  # a longer gap ends a flow
    active_gap_us: int = 5 * US      # a longer gap is an idle period
    bulk_gap_us: int = 1 * US        # a longer gap ends a bulk
    subflow_gap_us: int = 1 * US     # a longer gap starts a subflow
    bulk_min_packets: int = 4
    slice_us: int = US // 10         # time slice that bounds the work of one task
    per_file: bool = False           # flows never span capture files

    def __post_init__(self) -> None:
        if not self.bulk_gap_us <= self.active_gap_us <= self.idle_timeout_us:
            raise ValueError("bulk_gap_us must not exceed active_gap_us, nor that idle_timeout_us")
        if not 0 < self.slice_us <= min(self.bulk_gap_us, self.subflow_gap_us):
            raise ValueError("slice_us must be positive and not exceed any gap")


def _conversation_keys(s: FlowSettings) -> list[str]:
    keys = ["_k_lo_ip", "_k_lo_port", "_k_hi_ip", "_k_hi_port", "_k_nulls", "protocol"]
    return (["_k_file"] + keys) if s.per_file else keys


def _key_columns(s: FlowSettings) -> dict[str, Column]:
    """Conversation key columns that are never NULL: a NULL address becomes ''
    and a NULL port -1, and a bit mask records which were NULL, so keys stay
    exact and can be joined with plain equality."""
    nulls = (F.col("_lo_ip").isNull().cast("int") + F.col("_lo_port").isNull().cast("int") * 2
             + F.col("_hi_ip").isNull().cast("int") * 4 + F.col("_hi_port").isNull().cast("int") * 8)
    cols = {
        "_k_lo_ip": F.coalesce(F.col("_lo_ip"), F.lit("")),
        "_k_lo_port": F.coalesce(F.col("_lo_port"), F.lit(-1)),
        "_k_hi_ip": F.coalesce(F.col("_hi_ip"), F.lit("")),
        "_k_hi_port": F.coalesce(F.col("_hi_port"), F.lit(-1)),
    }
    if s.per_file:
        cols["_k_file"] = F.coalesce(F.col("capture_file"), F.lit(""))
        nulls = nulls + F.col("capture_file").isNull().cast("int") * 16
    cols["_k_nulls"] = nulls
    return cols


TCP_FLAG_BITS: tuple[tuple[str, int], ...] = (
    ("fin_flag_cnt", 1), ("syn_flag_cnt", 2), ("rst_flag_cnt", 4), ("psh_flag_cnt", 8),
    ("ack_flag_cnt", 16), ("urg_flag_cnt", 32), ("ece_flag_cnt", 64), ("cwr_flag_count", 128),
)


# How the values of several packets or segments are merged, and the value of one packet, in SQL.
Measures = dict[str, tuple[str, str]]


def _gap_measures(name: str, gap: str) -> Measures:
    """Number, sum, squares, largest and smallest of the gaps."""
    return {f"{name}_n": ("sum", f"cast({gap} IS NOT NULL AS bigint)"), f"{name}_sum": ("sum", gap),
            f"{name}_sq": ("sum", f"cast({gap} * {gap} AS decimal(20,0))"), f"{name}_max": ("max", gap),
            f"{name}_min": ("min", gap)}


def _packet_measures() -> Measures:
    """What is kept of packets. Names ending in 0 or 1 hold one side of the conversation."""
    def flag(bit: int, on: str = "true") -> tuple[str, str]:
        return "sum", f"cast({on} AND coalesce(tcp_flags, 0) & {bit} != 0 AS bigint)"

    out: Measures = {name: flag(bit) for name, bit in TCP_FLAG_BITS}
    out["first"] = ("min", "struct(ts_us AS ts, packet_id AS id, _side AS side)")
    out["last"] = ("max", "ts_us")
    out.update(_gap_measures("gap", "_gap"))
    for side in (0, 1):
        on, length = f"_side = {side}", "cast(payload_len AS bigint)"

        def own(value: str) -> str:
            return f"CASE WHEN {on} THEN {value} END"

        out.update({
            f"n{side}": ("sum", f"cast({on} AS bigint)"),
            f"len_sum{side}": ("sum", own(length)), f"len_sq{side}": ("sum", own(f"{length} * {length}")),
            f"len_max{side}": ("max", own(length)), f"len_min{side}": ("min", own(length)),
            f"hdr_sum{side}": ("sum", own("cast(header_len AS bigint)")),
            f"hdr_min{side}": ("min", own("cast(header_len AS bigint)")),
            f"data{side}": ("sum", f"cast(({on} AND payload_len > 0) AS bigint)"),
            f"window{side}": ("min", own("struct(ts_us AS ts, packet_id AS id, tcp_window AS size)")),
            f"psh{side}": flag(8, on), f"urg{side}": flag(32, on),
            f"first{side}": ("min", own("ts_us")), f"last{side}": ("max", own("ts_us")),
            **_gap_measures(f"gap{side}", f"({own('_side_gap')})"),
        })
    return out


def _merged(measures: Measures) -> list[Column]:
    """The measures of several groups of packets together."""
    return [F.expr(f"{merge}({name}) AS {name}") for name, (merge, _) in measures.items()]


BULK = ("bulks", "bulk_pkts", "bulk_bytes", "bulk_us")
PERIODS = tuple(f"{period}_{stat}" for period in ("active", "idle") for stat in ("max", "min", "mean", "std"))


def _bulk_sums(whole: Column, s: FlowSettings) -> dict[str, Column]:
    """Sums over the payload runs that are ``whole`` and long enough to be bulks, per side."""
    values = (F.lit(1), F.col("run_pkts"), F.col("run_bytes"), F.col("run_end") - F.col("run_start"))
    out = {}
    for side in (0, 1):
        is_bulk = whole & (F.col("run_pkts") >= s.bulk_min_packets) & (F.col("run_side") == side)
        out.update({f"{name}{side}": F.sum(F.when(is_bulk, value).otherwise(0)) for name, value in zip(BULK, values)})
    return out


def flow_segments(packets: DataFrame, settings: FlowSettings = FlowSettings()) -> DataFrame:
    """TCP and UDP packets as one row per conversation and time slice.

    Besides the measures, a segment has the sums of the bulks that lie within it, and
    ``open_runs``: its first and last payload run, which may go on in its neighbours.
    """
    s = settings
    a = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    b = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    p = packets.where(F.col("protocol").isin(6, 17)).withColumns({"_a": a, "_lo": F.least(a, b), "_hi": F.greatest(a, b)})
    p = p.withColumns({
        "_lo_ip": F.col("_lo.ip"), "_lo_port": F.col("_lo.port"),
        "_hi_ip": F.col("_hi.ip"), "_hi_port": F.col("_hi.port"),
        "_side": F.when(F.col("_a").eqNullSafe(F.col("_lo")), 0).otherwise(1),
        "_slice": F.floor(F.col("ts_us") / F.lit(s.slice_us)).cast("long"),
    })
    part = [*_conversation_keys(s), "_slice"]
    p = p.withColumns(_key_columns(s)).select(
        *part, "_side", "ts_us", "packet_id", "payload_len", "header_len", "tcp_flags", "tcp_window")
    order = Window.partitionBy(*part).orderBy("ts_us", "packet_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ts, side, has_payload = F.col("ts_us"), F.col("_side"), F.col("payload_len") > 0
    p = p.withColumns({
        "_gap": ts - F.lag("ts_us").over(order),
        "_side_gap": ts - F.when(side == 0, F.max(F.when(side == 0, ts)).over(before)).otherwise(
            F.max(F.when(side == 1, ts)).over(before)),
        "_sent_last": F.last(F.when(has_payload, side), ignorenulls=True).over(before),
    })
    turn = has_payload & ~F.col("_sent_last").eqNullSafe(side)
    p = p.withColumn("_run", F.when(has_payload, F.sum(turn.cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    measures = _packet_measures()
    runs = p.groupBy(*part, "_run").agg(
        *[F.expr(f"{merge}({value}) AS {name}") for name, (merge, value) in measures.items()],
        F.max("_side").alias("run_side"), F.count("*").alias("run_pkts"),
        F.sum(F.col("payload_len").cast("long")).alias("run_bytes"), F.min("ts_us").alias("run_start"),
        F.max("ts_us").alias("run_end"),
    ).withColumn("_runs", F.max("_run").over(Window.partitionBy(*part)))
    run = F.when(F.col("_run").isNotNull(), F.struct(
        "_run", "run_side", "run_pkts", "run_bytes", "run_start", "run_end"))
    inner = (F.col("_run") > 1) & (F.col("_run") < F.col("_runs"))
    segments = runs.groupBy(*part).agg(
        *_merged(measures), *[total.alias(name) for name, total in _bulk_sums(inner, s).items()], F.min(run).alias("_first"), F.max(run).alias("_last"))
    return segments.withColumn("open_runs", F.array_distinct(F.array("_first", "_last"))).drop("_first", "_last")


def _with_gap(name: str, gap: str) -> dict[str, Column]:
    """The gap measures ``name`` with one more gap, if it isn't NULL."""
    return {f"{name}_{part}": F.expr(value) for part, value in {
        "n": f"{name}_n + cast({gap} IS NOT NULL AS bigint)",
        "sum": f"coalesce({name}_sum, 0) + coalesce({gap}, 0)",
        "sq": f"coalesce({name}_sq, 0) + coalesce(cast({gap} * {gap} AS decimal(20,0)), 0)",
        "max": f"greatest({name}_max, {gap})", "min": f"least({name}_min, {gap})"}.items()}


def _merged_flows(segments: DataFrame, s: FlowSettings) -> DataFrame:
    """One row per flow with all measures, periods and bulks, still by side of the conversation."""
    keys, measures = _conversation_keys(s), _packet_measures()
    order = Window.partitionBy(*keys).orderBy("_slice")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("first.ts") - F.lag("last").over(order)
    rows = segments.withColumns({
        "_gap": gap, "_before0": F.max("last0").over(before), "_before1": F.max("last1").over(before)})
    begins = F.col("_gap").isNull() | (F.col("_gap") > s.idle_timeout_us)
    rows = rows.withColumns({
        "flow": F.last(F.when(begins, F.col("first")), ignorenulls=True).over(upto),
        "period": F.last(F.when(begins | (F.col("_gap") > s.active_gap_us), F.col("first.ts")), ignorenulls=True).over(upto),
        "_gap": F.when(~begins, F.col("_gap")),
    })
    added = _with_gap("gap", "_gap")
    for side in (0, 1):
        added.update(_with_gap(
            f"gap{side}", f"(first{side} - CASE WHEN _before{side} >= flow.ts THEN _before{side} END)"))
    rows = rows.withColumns({
        **added, "idle": F.when(F.col("_gap") > s.active_gap_us, F.col("_gap")),
        "subflows": (F.col("_gap") > s.subflow_gap_us).cast("long")})

    # A segment has a second row if its last run isn't its first; the measures stay with the first row.
    bulk_sums = [f"{name}{side}" for name in BULK for side in (0, 1)]
    kept = [*measures, *bulk_sums, "idle", "subflows"]
    rows = rows.select(*keys, "_slice", "flow", "period", *kept, F.posexplode_outer("open_runs").alias("_place", "run"))
    rows = rows.select(*keys, "_slice", "flow", "period", "_place", "run.*", *[
        F.expr(f"CASE WHEN _place = 0 THEN {name} END AS {name}") for name in kept])
    ordered = Window.partitionBy(*keys).orderBy("_slice", "_place")
    earlier = F.last(F.when(F.col("_run").isNotNull(), F.struct("run_side", "run_end")), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_earlier", earlier)
    goes_on = ((F.col("_place") == 0) & (F.col("_earlier.run_side") == F.col("run_side"))
               & (F.col("run_start") - F.col("_earlier.run_end") <= s.bulk_gap_us))
    fresh = F.col("_run").isNotNull() & ~F.coalesce(goes_on, F.lit(False))
    rows = rows.withColumn("_bulk", F.when(F.col("_run").isNotNull(), F.sum(fresh.cast("long")).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    sums = [F.sum(name).alias(name) for name in (*bulk_sums, "subflows")]
    runs = rows.groupBy(*keys, "flow", "period", "_bulk").agg(
        *_merged(measures), *sums, F.max("idle").alias("idle"), F.max("run_side").alias("run_side"),
        F.sum("run_pkts").alias("run_pkts"), F.sum("run_bytes").alias("run_bytes"),
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
    periods = runs.groupBy(*keys, "flow", "period").agg(
        *_merged(measures), F.sum("subflows").alias("subflows"), F.max("idle").alias("idle"),
        *[(F.coalesce(F.sum(name), F.lit(0)) + total).alias(name)
          for name, total in _bulk_sums(F.col("_bulk").isNotNull(), s).items()])
    active = (F.col("last") - F.col("period")).cast("double")
    return periods.groupBy(*keys, "flow").agg(
        *_merged(measures), *sums, *_stats("active", active), *_stats("idle", F.col("idle").cast("double")))


def _stats(prefix: str, value: Column) -> list[Column]:
    parts = {"max": F.max(value), "min": F.min(value), "mean": F.avg(value), "std": F.stddev_pop(value)}
    return [F.coalesce(part, F.lit(0.0)).alias(f"{prefix}_{name}") for name, part in parts.items()]


def _z(value: str) -> str:
    """Double, with NULL (an empty set) as 0."""
    return f"coalesce(cast({value} AS double), 0D)"


def _div(num: str, den: str) -> str:
    return f"CASE WHEN {den} != 0 THEN cast({num} AS double) / cast({den} AS double) ELSE 0D END"


def _variance(n: str, total: str, squares: str) -> str:
    """Population variance from exact sums."""
    total = f"cast({total} AS decimal(19,0))"
    spread = f"(cast({n} AS decimal(12,0)) * cast({squares} AS decimal(25,0)) - {total} * {total})"
    return _div(spread, f"(cast({n} AS double) * {n})")


def _spread(prefix: str, n: str, total: str, squares: str, most: str, least: str) -> dict[str, str]:
    """Largest, smallest, mean and deviation from sums."""
    return {f"{prefix}_max": _z(most), f"{prefix}_min": _z(least), f"{prefix}_mean": _z(_div(total, n)),
            f"{prefix}_std": _z(f"sqrt({_variance(n, total, squares)})")}


def _features() -> dict[str, str]:
    """Every flow measurement in SQL, from the merged measures of a flow."""
    def way(name: str, default: str = "NULL") -> tuple[str, str]:
        """The measure in forward and in backward direction."""
        low, high = name.format(0), name.format(1)
        return (f"coalesce(if(flow.side = 0, {low}, {high}), {default})",
                f"coalesce(if(flow.side = 0, {high}, {low}), {default})")

    n, length, squares = way("n{}"), way("len_sum{}", "0"), way("len_sq{}", "0")
    span = "(last - flow.ts)"
    secs, subflows = f"({span} / {US}D)", "(coalesce(subflows, 0) + 1)"
    count, total, all_squares = "(n0 + n1)", f"({length[0]} + {length[1]})", f"({squares[0]} + {squares[1]})"
    out = {
        "packets": count, "flow_duration": f"cast({span} AS double)",
        "flow_byts_s": _div(total, secs), "flow_pkts_s": _div(count, secs),
        "fwd_pkts_s": _div(n[0], secs), "bwd_pkts_s": _div(n[1], secs), "down_up_ratio": _div(n[1], n[0]),
        **_spread("pkt_len", count, total, all_squares, "greatest(len_max0, len_max1)", "least(len_min0, len_min1)"),
        "pkt_len_var": _variance(count, total, all_squares),
        **_spread("flow_iat", "gap_n", "gap_sum", "gap_sq", "gap_max", "gap_min"),
        **{name: _z(name) for name, _ in TCP_FLAG_BITS},
        "fwd_seg_size_min": _z(way("hdr_min{}")[0]), "fwd_act_data_pkts": _z(way("data{}")[0]),
        **{name: name for name in PERIODS},
    }
    for at, d in enumerate(("fwd", "bwd")):
        gaps = [way(f"gap{{}}_{x}")[at] for x in ("n", "sum", "sq", "max", "min")]
        bulks, pkts, byts, us = (way(f"{name}{{}}")[at] for name in BULK)
        out.update({
            f"tot_{d}_pkts": _z(n[at]), f"totlen_{d}_pkts": _z(length[at]),
            **_spread(f"{d}_pkt_len", n[at], length[at], squares[at], way("len_max{}")[at], way("len_min{}")[at]),
            f"{d}_iat_tot": _z(gaps[1]), **_spread(f"{d}_iat", *gaps),
            f"{d}_psh_flags": _z(way("psh{}")[at]), f"{d}_urg_flags": _z(way("urg{}")[at]),
            f"{d}_header_len": _z(way("hdr_sum{}")[at]), f"init_{d}_win_byts": _z(way("window{}.size")[at]),
            f"subflow_{d}_pkts": _div(n[at], subflows), f"subflow_{d}_byts": _div(length[at], subflows),
            f"{d}_byts_b_avg": _div(byts, bulks), f"{d}_pkts_b_avg": _div(pkts, bulks),
            f"{d}_blk_rate_avg": _div(byts, f"({us} / {US}D)"),
        })
    out["pkt_size_avg"] = out["pkt_len_mean"]
    out["fwd_seg_size_avg"], out["bwd_seg_size_avg"] = out["fwd_pkt_len_mean"], out["bwd_pkt_len_mean"]
    return out


def _flow_rows(segments: DataFrame, s: FlowSettings, names: tuple[str, ...]) -> DataFrame:
    """One row per flow: its key and the named measurements."""
    def end(which: str, bit: int) -> tuple[Column, Column]:
        missing = F.col("_k_nulls").bitwiseAND(F.lit(bit)) != 0, F.col("_k_nulls").bitwiseAND(F.lit(2 * bit)) != 0
        return F.when(~missing[0], F.col(f"_k_{which}_ip")), F.when(~missing[1], F.col(f"_k_{which}_port"))

    starts_low = F.col("flow.side") == 0
    low, high = end("lo", 1), end("hi", 4)
    key = [F.when(starts_low, x).otherwise(y).alias(name) for x, y, name in (
        (low[0], high[0], "src_ip"), (low[1], high[1], "src_port"), (high[0], low[0], "dst_ip"), (high[1], low[1], "dst_port"))]
    if s.per_file:
        key.insert(0, F.when(F.col("_k_nulls").bitwiseAND(F.lit(16)) == 0, F.col("_k_file")).alias("capture_file"))
    features = _features()
    return _merged_flows(segments, s).select(
        *key, "protocol", F.timestamp_micros(F.col("flow.ts")).alias("timestamp"),
        *[F.expr(features[name]).alias(name) for name in names])


def assemble_flows(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """One row per flow: key, duration (last minus first time) and packets."""
    return _flow_rows(segments, s, ("flow_duration", "packets"))


def flow_volume(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Packets and bytes per direction, rates per second and the down/up ratio."""
    return _flow_rows(segments, s, (
        "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts", "totlen_bwd_pkts", "flow_byts_s", "flow_pkts_s",
        "fwd_pkts_s", "bwd_pkts_s", "down_up_ratio"))


def flow_packet_lengths(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Payload length max, min, mean and deviation per direction and overall."""
    return _flow_rows(segments, s, (
        *[f"{prefix}_{stat}" for prefix in ("fwd_pkt_len", "bwd_pkt_len", "pkt_len") for stat in ("max", "min", "mean", "std")],
        "pkt_len_var", "pkt_size_avg", "fwd_seg_size_avg", "bwd_seg_size_avg"))


def flow_inter_arrival(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Gaps between consecutive packets of the flow and of each direction."""
    return _flow_rows(segments, s, (
        *[f"flow_iat_{stat}" for stat in ("mean", "std", "max", "min")],
        *[f"{d}_iat_{stat}" for d in ("fwd", "bwd") for stat in ("tot", "mean", "std", "max", "min")]))


def flow_tcp_flags(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Packets with each TCP flag set; PSH and URG also per direction."""
    return _flow_rows(segments, s, (
        *[name for name, _ in TCP_FLAG_BITS], "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags"))


def flow_headers(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Header bytes per direction, smallest forward header, forward data
    packets and the first TCP window of each direction."""
    return _flow_rows(segments, s, (
        "fwd_header_len", "bwd_header_len", "fwd_seg_size_min", "fwd_act_data_pkts", "init_fwd_win_byts", "init_bwd_win_byts"))


def flow_subflows(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Packets and bytes per direction divided by 1 + gaps above the subflow gap."""
    return _flow_rows(segments, s, ("subflow_fwd_pkts", "subflow_bwd_pkts", "subflow_fwd_byts", "subflow_bwd_byts"))


def flow_active_idle(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Active periods (from their first to their last packet) and the idle gaps between them."""
    return _flow_rows(segments, s, PERIODS)


def flow_bulk(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Bytes and packets per bulk and bulk byte rate, per direction.

    A bulk is a run of at least ``bulk_min_packets`` consecutive payload
    packets of one direction with no gap above ``bulk_gap_us``.
    """
    return _flow_rows(segments, s, tuple(f"{d}_{x}" for d in ("fwd", "bwd") for x in (
        "byts_b_avg", "pkts_b_avg", "blk_rate_avg")))


def extract_flows(segments: DataFrame, s: FlowSettings = FlowSettings()) -> DataFrame:
    """Full flow records: the 82 flow columns in the flow meter's order."""
    measurements = tuple(name for name in SNAKE_NAMES if name not in FLOW_KEY)
    return _flow_rows(segments, s, measurements).select(*(["capture_file"] if s.per_file else []), *SNAKE_NAMES)


def flows_as_csv_rows(flows: DataFrame) -> DataFrame:
    """Flow records with the event time as ISO text, as the flow CSV carries it."""
    text = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return flows.withColumn("timestamp", text)
