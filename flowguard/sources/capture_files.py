"""Capture files of any size, read from a folder by several tasks per file.

A data source deals every file into parts of equal size. A part can begin inside a
record, so its task looks for the first place from which plausible records follow one
another. Each part also reports where its first record began and where the record after
its last one begins. A file whose parts do not meet is read again by a single task, so
a wrong guess costs time but never a packet.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from flowguard.session import stored
from flowguard.sources import pcap

PART_BYTES = 128 << 20
SEARCH_BYTES = 1 << 20
LONGEST_RECORD = 262_144  # the largest snapshot length that capture tools write
CHAIN = 32                # records that must follow one another
TIME_RANGE = 1 << 25      # seconds, about a year, between records of one file

PART_FIELDS = ("part", "part_end", "first_record", "next_record", "records")


def _open(path: str) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def find_record(file: pa.NativeFile, kind: tuple[str, bool], low: int, high: int) -> int | None:
    """The first place from ``low`` and before ``high`` that looks like the beginning of a record."""
    if low <= pcap.FILE_HEADER:
        return pcap.FILE_HEADER
    order, nanos = kind
    file.seek(pcap.FILE_HEADER)
    first_second = int(np.frombuffer(file.read(4), f"{order}u4")[0])
    file.seek(low)
    data, size = file.read(SEARCH_BYTES), file.size()
    if len(data) < pcap.RECORD_HEADER:
        return None
    places = len(data) - pcap.RECORD_HEADER + 1
    second, fraction, kept, full = (
        np.ndarray(places, f"{order}u4", data, 4 * field, (1,)).astype(np.int64) for field in range(4))
    likely = ((np.abs(second - first_second) < TIME_RANGE) & (fraction < (10 ** 9 if nanos else 10 ** 6))
              & (kept > 0) & (kept <= LONGEST_RECORD) & (kept <= full))
    for start in np.flatnonzero(likely[:high - low]).tolist():
        place, links = start, 0
        while links < CHAIN and place < places and likely[place]:
            place += pcap.RECORD_HEADER + int(kept[place])
            links += 1
        if links == CHAIN or place >= places:
            return low + start
    return None


class FilePart(InputPartition):
    """Bytes ``low`` to ``high`` of a file."""

    def __init__(self, path: str, low: int, high: int):
        self.path, self.low, self.high = path, low, high


class CaptureReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.files = options.get("path"), json.loads(options.get("files", "null"))
        self.part_bytes = int(options.get("partBytes", PART_BYTES))

    def _listed(self) -> Iterator[tuple[str, int]]:
        if self.files is not None:
            yield from self.files
            return
        store, place = fs.FileSystem.from_uri(self.folder)
        prefix = self.folder.rstrip("/")
        place = place.rstrip("/")
        for found in store.get_file_info(fs.FileSelector(place, recursive=True)):
            if found.is_file and found.extension == "pcap":
                yield prefix + found.path[len(place):], found.size

    def partitions(self) -> list[FilePart]:
        return [FilePart(path, low, min(low + self.part_bytes, size)) for path, size in self._listed()
                for low in range(0, max(size, 1), self.part_bytes)]

    def read(self, part: FilePart) -> Iterator[pa.RecordBatch]:
        """Packet rows, numbered within the part, then one row about the part itself."""
        with _open(part.path) as file:
            kind = pcap.file_kind(file)
            first = None if kind is None else find_record(file, kind, part.low, part.high)
            records, after = 0, first
            if first is not None:
                for block, after in pcap.read_blocks(file, kind, first, part.high):
                    if len(block.records):
                        yield self._with_part(pcap.packet_rows(part.path, block, records), part.low)
                        records += len(block.records)
            status = pcap.status_row(part.path, "failed" if kind is None else "ok" if records else "empty")
            yield self._with_part(status, part.low, part.high, first, after, records)

    @staticmethod
    def _with_part(rows: pa.RecordBatch, *values: int | None) -> pa.RecordBatch:
        for place, name in enumerate(PART_FIELDS):
            value = values[place] if place < len(values) else None
            rows = rows.append_column(name, pa.repeat(pa.scalar(value, pa.int64()), rows.num_rows))
        return rows


class CaptureFiles(DataSource):
    """``spark.read.format("capture_files").load(folder)``: all ``*.pcap`` files below a folder.

    Option ``partBytes`` is the size of the parts; ``files`` is a JSON list of (path, size)
    to read in place of a folder.
    """

    @classmethod
    def name(cls) -> str:
        return "capture_files"

    def schema(self) -> str:
        return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in pcap.SPARK_SCHEMA),
                          *(f"{name} bigint" for name in PART_FIELDS)])

    def reader(self, schema) -> CaptureReader:
        return CaptureReader(self.options)


def decode_capture_files(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Status and packet rows of the ``*.pcap`` files below ``folder``, as ``pcap.decode_captures`` gives them.

    ``folder`` is an absolute path or an address that Arrow can open (file, hdfs, s3, gs, abfs). The
    decoded rows are stored once; packets are numbered by the records of the parts before theirs.
    """
    spark.dataSource.register(CaptureFiles)
    source = spark.read.format("capture_files")
    rows = stored(source.option("partBytes", part_bytes).load(folder), "capture-parts")
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("next_record").over(earlier)
    meets = F.when(F.col("first_record").isNull(), reached >= F.col("part_end")).otherwise(
        F.col("first_record") == reached)
    parts = rows.where("part_end IS NOT NULL").select(
        "path", "part", "part_end", "status", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"),
        ((F.col("part") == 0) | (F.col("status") == "failed") | F.coalesce(meets, F.lit(False))).alias("meets"))
    files = parts.groupBy("path").agg(
        F.max("status").alias("status"), F.max("part_end").alias("size"), F.bool_and("meets").alias("whole"))
    again = [(r.path, r.size) for r in files.where("NOT whole").select("path", "size").collect()]
    good = parts.withColumn("whole", F.bool_and("meets").over(Window.partitionBy("path"))).where("whole")
    packets = rows.where("packet_id IS NOT NULL").join(good.select("path", "part", "before"), ["path", "part"]).withColumn(
        "packet_id", F.col("packet_id") + F.col("before"))
    columns = pcap.SPARK_SCHEMA.names
    out = packets.select(*columns).unionByName(
        files.where("whole").select("path", "status"), allowMissingColumns=True).select(*columns)
    if again:
        largest = max(size for _, size in again)
        out = out.unionByName(source.option("files", json.dumps(again)).option("partBytes", largest).load().select(*columns))
    return out
