"""WARC archives: a Spark data source that reads them, and a writer that stores equal payloads once.

The writer leaves the files to Spark's text sink: a record ends with two line ends, and so does
each line of the sink, so its committed, retried output is a valid archive on any file system
that Spark writes to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from fluxcast.llm.tables import read
from fluxcast.session import work_path

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_length long, payload binary")
#: The header behind each column that a filter can be pushed down for.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
#: An extension field: a revisit record has no payload of its own, but tells how long it was.
LENGTH_HEADER = "X-Payload-Length"
BATCH_BYTES = 8 << 20


class ArchiveFile(InputPartition):
    """One archive file, read by one task."""

    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    """Reads the records that the pushed predicates let through; of others only the header is parsed."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.allowed = path, payload, {}

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if len(getattr(item, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(item, (EqualTo, In)):
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                self.allowed[column] = self.allowed.get(column, values) & values
            elif column == "record_type" and isinstance(item, IsNotNull):
                continue
            else:
                yield item

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(folder)
        files = [info] if info.is_file else store.get_file_info(fs.FileSelector(folder, recursive=True))
        scheme = self.path.split("://")[0] + "://" if "://" in self.path else ""
        host = self.path.removeprefix(scheme).split("/")[0] if scheme and not isinstance(store, fs.LocalFileSystem) else ""
        names = sorted(f.path for f in files if f.is_file and not f.base_name.startswith(("_", ".")))
        return [ArchiveFile(scheme + (name if name.startswith(host) else host + name)) for name in names]

    def _records(self, path: str) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name, compression="detect", buffer_size=1 << 20) as raw:
            stream = pa.PythonFile(raw, mode="r") if not hasattr(raw, "readline") else raw
            source = _Buffered(stream)
            while (line := source.line()) is not None:
                if not line.startswith(b"WARC/"):
                    continue
                head = {}
                while line := source.line():
                    key, _, value = line.partition(b":")
                    head[key.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
                length = int(head.get("content-length", 0))
                wanted = all(head.get(HEADERS[c]) in values for c, values in self.allowed.items())
                body = source.take(length, wanted and self.payload)
                if wanted:
                    yield (*(head.get(h) for h in HEADERS.values()), int(head.get(LENGTH_HEADER.lower(), length)), body)

    def read(self, partition):
        if partition is None:
            return
        names = [*HEADERS, "payload_length", "payload"]
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        rows, held = [], 0
        for row in self._records(partition.value):
            rows.append(row)
            held += 200 + len(row[-1] or b"")
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)


class _Buffered:
    """Lines and byte ranges of a stream, with a bounded buffer."""

    def __init__(self, stream):
        self.stream, self.data, self.at = stream, b"", 0

    def _more(self) -> bool:
        more = self.stream.read(1 << 20)
        self.data, self.at = self.data[self.at:] + more, 0
        return bool(more)

    def line(self) -> bytes | None:
        """The next line without its end; None after the last."""
        while (end := self.data.find(b"\n", self.at)) < 0:
            if not self._more():
                rest, self.data, self.at = self.data[self.at:], b"", 0
                return rest or None
        line = self.data[self.at:end].rstrip(b"\r")
        self.at = end + 1
        return line

    def take(self, size: int, wanted: bool) -> bytes | None:
        """The next ``size`` bytes; None if they are only skipped."""
        parts = []
        while size > 0:
            if self.at >= len(self.data) and not self._more():
                raise ValueError("the archive ends inside a record")
            part = self.data[self.at:self.at + size]
            self.at += len(part)
            size -= len(part)
            if wanted:
                parts.append(part)
        return b"".join(parts) if wanted else None


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payload`` = false leaves all payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``, plain or gzip-compressed."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def base32_sha1(payload) -> F.Column:
    """The bare upper-case base32 SHA-1 of a column: four groups of 40 bits, eight digits each."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzip-compressed archives.

    Of equal payloads of at least ``revisit_from`` bytes only that of the smallest page_id is
    stored, as a response; the others are revisit records that refer to it.  A null html is an
    empty payload, a null url an empty target.  Rows that repeat the smallest page_id are all
    responses; rows without page_id come after all others and are responses if no other row has
    their payload.  Line ends in urls become spaces.  Other columns are ignored.
    """
    rows = pages.select("page_id", F.translate(F.coalesce("url", F.lit("")), "\r\n", "  ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = (F.col("bytes") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("first"))

    def urn(column):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    lines = [("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", urn("page_id")),
             ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
             ("WARC-Refers-To", F.when(again, urn("first"))), (LENGTH_HEADER, F.col("bytes").cast("string")),
             ("Content-Type", F.lit("text/html; charset=utf-8")),
             ("Content-Length", F.when(again, 0).otherwise(F.col("bytes")).cast("string"))]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in lines))
    record = F.concat(head, F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("html")))
    (rows.join(first, "digest").select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def archived_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` of records of ``write_warc``.

    Length and digest of a response are those of the payload that was read, so a damaged one shows.
    A revisit has no payload; its header tells both.
    """
    def number(column):
        return F.expr(f"try_cast(regexp_extract({column}, '([0-9-]+)>$', 1) as bigint)")

    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.expr("substring(payload_digest, 6)")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of a crawl, equal pages once, and list the records read back."""
    path = work_path(spark, "warc")
    write_warc(read(spark, folder, "pages"), path)
    return archived_pages(read_warc(spark, path))
