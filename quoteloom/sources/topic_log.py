"""A topic kept as files, read as a stream from any offset.

The log has a folder per topic and partition. Its Parquet files hold the records in
offset order, so their footers tell which offsets and times a file covers, and a
reader opens only what it needs. Progress is one offset per partition, saved in the
query's checkpoint.

>>> spark.dataSource.register(TopicLog)
>>> spark.readStream.format("topic_log").option("start", "latest").load(path)

``start`` is ``earliest`` (the default), ``latest``, a time in ISO format, or JSON that
gives an offset per partition, ``{"topic/0": 17}``; partitions not named there start at
their first record. A time stands for each partition's first record at or after it,
whatever the times of the records behind that one.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quoteloom.schemas import ENVELOPE

PARTS = ("topic", "partition")
MICROS = "timestamp_micros"
# Offset of a partition in which no record at or after the starting time was seen yet.
WAITING = -1
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def append_log(envelope: DataFrame, path: str) -> None:
    """Append records to the log at ``path``, a few files per partition."""
    keys = [*PARTS, "offset"]
    # Footers tell the range of a number, but not that of Spark's timestamps.
    timed = envelope.withColumn(MICROS, F.unix_micros("timestamp"))
    (timed.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("append").partitionBy(*PARTS).parquet(path))


@dataclass(frozen=True)
class Segment:
    """A row group of a file: what it covers, from the file's footer."""

    file: str
    group: int
    first: int
    last: int
    newest: int


@dataclass
class Span(InputPartition):
    """Records of one row group from offset ``start`` up to ``end``, without it."""

    topic: str
    partition: int
    segment: Segment
    start: int
    end: int


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _open(path: str, file: str):
    import pyarrow.parquet as pq

    return pq.ParquetFile(_filesystem(path)[0].open_input_file(file))


class TopicLogReader(DataSourceStreamReader):
    def __init__(self, path: str, start: str):
        self.path, self.start = path, start
        self.since = None
        self.offsets: dict[str, int] = {}
        if start.startswith("{"):
            self.offsets = json.loads(start)
        elif start not in ("earliest", "latest"):
            time = dt.datetime.fromisoformat(start)
            time = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
            self.since = (time - EPOCH) // dt.timedelta(microseconds=1)
        self.known: dict[str, tuple[str, list[Segment]]] = {}

    def segments(self) -> dict[str, list[Segment]]:
        """All row groups by partition, in offset order. Footers are read once."""
        from pyarrow import fs

        filesystem, root = _filesystem(self.path)
        for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            steps = info.path[len(root):].strip("/").split("/")
            if info.path in self.known or not info.is_file or any(s[0] in "_." for s in steps):
                continue
            # Names are written as in a URL.
            topic, partition = (_unescape(s.split("=", 1)[1]) for s in steps[:2])
            footer = _open(self.path, info.path).metadata
            columns = {footer.schema.column(i).name: i for i in range(footer.num_columns)}
            found = []
            for group in range(footer.num_row_groups):
                offset, time = (footer.row_group(group).column(columns[c]).statistics for c in ("offset", MICROS))
                found.append(Segment(info.path, group, offset.min, offset.max, time.max))
            self.known[info.path] = f"{topic}/{partition}", found
        out: dict[str, list[Segment]] = {}
        for name, found in self.known.values():
            out.setdefault(name, []).extend(found)
        return {name: sorted(found, key=lambda s: s.first) for name, found in out.items()}

    def first_since(self, segments: list[Segment]) -> int | None:
        """The first offset with a time at or after the start."""
        for s in segments:
            if s.newest >= self.since:
                rows = _open(self.path, s.file).read_row_group(s.group, ["offset", MICROS]).to_pylist()
                return min(r["offset"] for r in rows if r[MICROS] >= self.since)
        return None

    def initialOffset(self) -> dict:
        return self.latestOffset() if self.start == "latest" else {}

    def latestOffset(self) -> dict:
        ends = {name: found[-1].last + 1 for name, found in self.segments().items()}
        if self.since is not None:
            return {name: end if self.first_since(self.segments()[name]) is not None else WAITING
                    for name, end in ends.items()}
        return ends

    def partitions(self, start: dict, end: dict) -> list[Span]:
        spans = []
        for name, segments in self.segments().items():
            upto = end.get(name, WAITING)
            if upto == WAITING:
                continue
            # A given offset may be one that the partition has not reached yet.
            since = max(start.get(name, WAITING), self.offsets.get(name, WAITING))
            if since == WAITING:
                since = self.first_since(segments) if self.since is not None else 0
            topic, partition = name.rsplit("/", 1)
            spans += [Span(topic, int(partition), s, since, upto) for s in segments if s.last >= since and s.first < upto]
        return spans

    def read(self, span: Span) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        file = _open(self.path, span.segment.file)
        for batch in file.iter_batches(row_groups=[span.segment.group], columns=["key", "value", "offset", "timestamp"]):
            offset = batch.column("offset")
            batch = batch.filter(pc.and_(pc.greater_equal(offset, span.start), pc.less(offset, span.end)))
            n = batch.num_rows
            columns = {
                "key": batch.column("key").cast(pa.binary()), "value": batch.column("value").cast(pa.binary()),
                "topic": pa.array([span.topic] * n, pa.string()), "partition": pa.array([span.partition] * n, pa.int32()),
                "offset": batch.column("offset"), "timestamp": batch.column("timestamp").cast(pa.timestamp("us", "UTC")),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _unescape(name: str) -> str:
    from urllib.parse import unquote

    return unquote(name)


class TopicLog(DataSource):
    """The stream source ``topic_log``; see the module's description for its options."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self):
        return ENVELOPE

    def streamReader(self, schema) -> TopicLogReader:
        return TopicLogReader(self.options["path"], self.options.get("start", "earliest"))


def topic_scan(spark, path: str, start: str = "latest") -> DataFrame:
    """A stream of the records of the log at ``path``; see the module's description for ``start``."""
    spark.dataSource.register(TopicLog)
    return spark.readStream.format("topic_log").option("start", start).load(path)
