"""Normalising flow records before scoring and counting.

Each function takes and returns a DataFrame and works on a table or a stream.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import finite_or_zero, floor_to_long
from flowguard.schema import ALIASES, DISPLAY_OF, MODEL_FEATURES, SNAKE_OF


def rename_present(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Rename old to new only where old exists and new does not."""
    have = set(df.columns)
    todo = {old: new for old, new in pairs.items() if old in have and new not in have}
    return df.withColumnsRenamed(todo) if todo else df


def normalize_names(df: DataFrame, dialect: str = "snake") -> DataFrame:
    """Translate flow column names to one dialect ("snake" or "display").

    Accepted aliases (such as ``cwe_flag_count``) map to the canonical name.
    Columns that are not flow columns pass through unchanged.
    """
    pairs: dict[str, str] = {}
    for canonical, aliases in ALIASES.items():
        for alias in aliases:
            pairs[alias] = canonical
    pairs.update(SNAKE_OF)
    df = rename_present(df, pairs)
    if dialect == "display":
        df = rename_present(df, DISPLAY_OF)
    elif dialect != "snake":
        raise ValueError(f"unknown dialect {dialect!r}")
    return df


def host_list(hosts: DataFrame, roles: Iterable[str] = ("target",)) -> DataFrame:
    """Monitored protected hosts with one of ``roles``, as ``host_ip`` rows."""
    return (
        hosts.where(F.col("role").isin(list(roles)) & (F.col("monitored") == F.lit(True)))
        .select("host_ip")
        .where(F.col("host_ip").isNotNull())
        .distinct()
    )


def filter_targets(df: DataFrame, hosts: DataFrame, roles: Iterable[str] = ("target",),
                   col: str = "dst_ip") -> DataFrame:
    """Keep rows whose ``col`` is a monitored host of the given roles (exact text).

    A left semi join for host lists of any size; Spark broadcasts a small one.
    """
    wanted = host_list(hosts, roles).withColumnRenamed("host_ip", "_host")
    return df.join(wanted, F.col(col) == F.col("_host"), "left_semi")


def filter_either_end(df: DataFrame, hosts: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Keep rows where ``src_ip`` or ``dst_ip`` is a monitored host of ``roles``."""
    wanted = host_list(hosts, roles)
    src = wanted.withColumnRenamed("host_ip", "_src_host")
    dst = wanted.withColumnRenamed("host_ip", "_dst_host")
    met = df.join(src, F.col("src_ip") == F.col("_src_host"), "left").join(
        dst, F.col("dst_ip") == F.col("_dst_host"), "left")
    return met.where("_src_host IS NOT NULL OR _dst_host IS NOT NULL").select(df.columns)


def add_missing_features(df: DataFrame, features: Iterable[str] = MODEL_FEATURES) -> DataFrame:
    """Add each absent feature as 0.0."""
    have = set(df.columns)
    missing = {f: F.lit(0.0) for f in features if f not in have}
    if missing:
        logging.getLogger(__name__).warning("input lacks features, which count as 0: %s", ", ".join(missing))
    return df.withColumns(missing) if missing else df


def clean_features(df: DataFrame, features: Iterable[str] = MODEL_FEATURES) -> DataFrame:
    """Cast features to double; text, NULL, NaN and infinities become 0.0."""
    return df.withColumns({f: finite_or_zero(F.col(f"`{f}`").try_cast("double")) for f in features})


def prepare_features(df: DataFrame, features: Iterable[str] = MODEL_FEATURES) -> DataFrame:
    """Aliases resolved, missing features added, every feature finite."""
    features = list(features)
    df = normalize_names(df, "snake")
    return clean_features(add_missing_features(df, features), features)


def packet_total(df: DataFrame) -> Column:
    """floor(forward) + floor(backward) packets as a 64-bit count (0 if absent).

    A sum beyond 64 bits counts as the limit.
    """
    have = set(df.columns)
    if "tot_fwd_pkts" not in have or "tot_bwd_pkts" not in have:
        return F.lit(0).cast("long")
    total = F.try_add(floor_to_long(F.col("tot_fwd_pkts")), floor_to_long(F.col("tot_bwd_pkts")))
    limit = F.when(F.col("tot_fwd_pkts") > 0, F.lit(2 ** 63 - 1)).otherwise(F.lit(-2 ** 63))
    return F.coalesce(total, limit)


def service_flags(df: DataFrame) -> DataFrame:
    """is_http, is_udp, is_ftp, is_ssh: port tests ignore protocol, so they overlap."""
    port = F.coalesce(F.col("dst_port").cast("int"), F.lit(0))
    proto = F.coalesce(F.col("protocol").cast("int"), F.lit(0))
    return df.withColumns({
        "is_http": port.isin(80, 443, 8080),
        "is_udp": proto == 17,
        "is_ftp": port == 21,
        "is_ssh": port == 22,
    })
