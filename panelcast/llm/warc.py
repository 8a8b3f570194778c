"""Web archives (WARC files) as a Spark data source, and pages stored without repeated payloads.

Reading is planned by files: small archives share a task. The reader parses a record's headers
first, tests the filters that Spark pushed down on them, and seeks past the content of records
that are dropped or whose payload nobody asked for. Writing gives every task its own files; a list
written at the end names the finished ones, so what a lost or repeated task leaves behind is never
read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.materialize import materialize
from panelcast.session import new_run_dir

#: Every column but the payload is known from a record's headers. `payload_bytes` is the size of
#: the whole payload, also where a revisit leaves it out; ids stand without angle brackets.
RECORDS = (
    "record_id string, record_type string, target_uri string, date string, content_type string, "
    "payload_digest string, refers_to string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING = "_finished-"
#: Archives are closed beyond this size, and small ones share a task up to it.
ARCHIVE_BYTES = 128_000_000
BATCH_BYTES = 8_000_000
#: Up to so many repeated payloads are sent to every task.
BROADCAST_PAYLOADS = 500_000
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ------------------------------------------------------------ reading


def _header_lines(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Named fields up to the next blank line, names in lower case, and the bytes read."""
    fields, size, name = {}, 0, ""
    while line := stream.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, size


def read_records(
    stream: io.BufferedIOBase, wanted: Callable[[dict], bool], payloads: bool, verify: bool
) -> Iterator[dict]:
    """The records of an archive that `wanted` accepts by their headers. Content is read only for
    these, and only if the payload is asked for or its digest is to be verified."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields, _ = _header_lines(stream)
        left = int(fields["content-length"])
        record = {column: fields.get(header) for column, header in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            record[column] = record[column] and record[column].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        record["content_type"] = fields.get("content-type")
        if not wanted(record):
            stream.seek(left, io.SEEK_CUR)
            continue
        size = None
        if (record["content_type"] or "").startswith("application/http"):
            http, read = _header_lines(stream)
            left -= read
            record["content_type"] = http.get("content-type")
            size = http.get("content-length")
        revisit = record["record_type"] == "revisit"
        record["payload_bytes"] = (int(size) if size else None) if revisit else left
        if revisit or not (payloads or verify):
            stream.seek(left, io.SEEK_CUR)
        else:
            payload = stream.read(left)
            if verify and record["payload_digest"] not in (None, _digest(payload)):
                raise ValueError(f"damaged payload in record {record['record_id']}")
            record["payload"] = payload
        yield record


def _test(rule: ds.Filter) -> Callable[[dict], bool] | None:
    """The rule as a test on header columns, or None where Spark has to apply it."""
    column = rule.attribute[0] if len(getattr(rule, "attribute", ())) == 1 else None
    if column not in HEADERS:
        return None
    tests = {
        ds.EqualTo: lambda value: value is not None and value == rule.value,
        ds.In: lambda value: value is not None and value in rule.value,
        ds.StringStartsWith: lambda value: value is not None and value.startswith(rule.value),
        ds.IsNotNull: lambda value: value is not None,
    }
    test = tests.get(type(rule))
    return test and (lambda record: test(record[column]))


@dataclass
class Archives(ds.InputPartition):
    files: tuple[str, ...]

    def __init__(self, files: Sequence[str]) -> None:
        self.files = tuple(files)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.path, self.schema = options["path"], schema
        self.verify = options.get("verify", "false").lower() == "true"
        self.archive_bytes = int(options.get("partitionbytes", ARCHIVE_BYTES))
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for rule in filters:
            if _test(rule):
                self.filters.append(rule)
            else:
                yield rule

    def partitions(self) -> list[Archives]:
        system, path = _folder(self.path)
        found = system.get_file_info(path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        listings = [f.path for f in files if f.base_name.startswith(LISTING)]
        if listings:
            names = {n for f in listings for n in system.open_input_file(f).read().decode().split()}
            files = [f for f in files if f.base_name in names]
        archives = sorted((f.path, f.size) for f in files if f.path.endswith((".warc", ".warc.gz")))
        tasks, size = [], self.archive_bytes
        for name, of in archives:
            if size + of > self.archive_bytes:
                tasks.append([])
                size = 0
            tasks[-1].append(name)
            size += of
        return [Archives(files) for files in tasks] or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        tests = [_test(rule) for rule in self.filters]
        schema = to_arrow_schema(self.schema)
        system, _ = _folder(self.path)
        rows, size = [], 0
        for name in partition.files:
            with io.BufferedReader(system.open_input_file(name), 1 << 20) as raw:
                stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                records = read_records(stream, lambda r: all(t(r) for t in tests), "payload" in schema.names, self.verify)
                for record in records:
                    rows.append({column: record.get(column) for column in schema.names})
                    size += 200 + len(rows[-1].get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


# ------------------------------------------------------------ writing


def _field(value: str) -> str:
    """A header value on one line: control characters and blanks are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f-\x9f\u2028\u2029]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(record: dict) -> bytes:
    """A record as it stands in an archive. The payload is wrapped into the HTTP response that it
    came in; a revisit keeps only that response's headers."""
    payload = b"" if record["record_type"] == "revisit" else record["payload"] or b""
    size = len(payload) if record["payload_bytes"] is None else record["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {record['content_type'] or 'text/html'}\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record['record_type']}",
        f"WARC-Record-ID: <{_field(record['record_id'])}>",
        f"WARC-Date: {record['date']}",
    ]
    if record["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_field(record['target_uri'])}")
    if record["payload_digest"]:
        lines.append(f"WARC-Payload-Digest: sha1:{record['payload_digest']}")
    if record["refers_to"]:
        lines += [f"WARC-Refers-To: <{_field(record['refers_to'])}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http.encode()) + len(payload)}"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", http.encode(), payload, b"\r\n\r\n"])


@dataclass
class Written(ds.WriterCommitMessage):
    files: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.packed = options.get("compression", "none") == "gzip"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _folder(self.path)
        system.create_dir(path, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for record in (row for part in _row_slices(batch) for row in part.to_pylist()):
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc" + ".gz" * self.packed)
                    out, size = system.open_output_stream(f"{path}/{files[-1]}", compression=None), 0
                data = record_bytes(record)
                data = gzip.compress(data, 6) if self.packed else data
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _folder(self.path)
        system.create_dir(path, recursive=True)
        names = "\n".join(name for message in messages if message for name in message.files)
        with system.open_output_stream(f"{path}/{LISTING}{uuid.uuid4().hex}", compression=None) as out:
            out.write(names.encode())


def _row_slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


class WarcDataSource(ds.DataSource):
    """Format `warc`. Options for reading: verify (check every payload read against its digest),
    partitionBytes. For writing: compression (none or gzip). Saving always adds to a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader({k.lower(): v for k, v in self.options.items()}, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter({k.lower(): v for k, v in self.options.items()})


def write_warc(records: DataFrame, path: str, compression: str = "none") -> None:
    """Add records, with the columns of RECORDS, to the folder. Plain archives let readers seek
    over payloads; gzip ones take less room."""
    records.sparkSession.dataSource.register(WarcDataSource)
    columns = [field.split()[0] for field in RECORDS.split(", ")]
    records.select(*columns).write.format("warc").option("compression", compression).mode("append").save(path)


def read_warc(spark: SparkSession, path: str, columns: Sequence[str] | None = None, verify: bool = False) -> DataFrame:
    """The records of an archive or of a folder of archives, with the named columns of RECORDS, or
    all. Filters on header columns are applied before any content is read. This turns on filter
    pushdown for Python data sources in the session, which Spark requires."""
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(WarcDataSource)
    schema = ", ".join(f for f in RECORDS.split(", ") if columns is None or f.split()[0] in columns)
    return spark.read.format("warc").schema(schema).option("verify", str(verify).lower()).load(path)


# ------------------------------------------------------------ pages


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base32, 40 bits at a time."""
    digits = [F.conv(F.substring(F.sha1(content), 10 * i + 1, 10), 16, 32) for i in range(4)]
    joined = F.concat(*[F.lpad(d, 8, "0") for d in digits])
    return F.translate(joined, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _with_newest(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with `newest`, the largest page_id that has the same payload, where others have it too.

    Repeated payloads are counted first, one row for each. Where these are too many to send to
    every task, the pages are shuffled by payload; those of the at most 1,000 most common payloads
    are still told by a broadcast and dealt by page, so no payload fills a task.
    """
    same = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    same = same.agg(F.max("page_id").alias("newest"), F.count("*").alias("copies"))
    repeated = materialize(same.where("copies > 1"))
    if repeated.count() <= BROADCAST_PAYLOADS:
        return pages.join(F.broadcast(repeated.drop("copies")), "payload_digest", "left")
    common = F.col("copies") >= F.lit(pages.count() / 1000)
    known = repeated.where(common).select("payload_digest", F.col("newest").alias("of_common"))
    dealt = pages.join(F.broadcast(known), "payload_digest", "left")
    by_page = F.concat_ws(":", "payload_digest", "page_id")
    dealt = dealt.withColumn("key", F.when(F.col("of_common").isNull(), F.col("payload_digest")).otherwise(by_page))
    rest = repeated.where(~common).select(F.col("payload_digest").alias("key"), "newest")
    return dealt.join(rest, "key", "left").withColumn("newest", F.coalesce("of_common", "newest"))


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A record for each row of pages (page_id, url, html), payloads being the html in UTF-8.

    Among equal payloads of at least `least_bytes`, the one with the largest page_id is the
    response and the others revisit it. A null html is empty. Rows without an id are responses of
    their own, and so are all rows that repeat the largest id.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", html.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    rows = _with_newest(sized, least_bytes).withColumn(
        "revisit", F.coalesce((F.col("payload_bytes") >= least_bytes) & (F.col("page_id") < F.col("newest")), F.lit(False))
    )

    def urn(page: Column) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))

    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    return rows.select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(F.col("revisit"), "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        "payload_digest",
        F.when(F.col("revisit"), urn(F.col("newest"))).alias("refers_to"),
        "payload_bytes",
        F.when(~F.col("revisit"), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives say about each page, every stored payload checked against its digest."""
    columns = ["record_id", "record_type", "payload_digest", "refers_to", "payload_bytes"]
    records = read_warc(spark, path, columns, verify=True).where(F.col("record_type").isin("response", "revisit"))

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages into new archives in the shared folder and read them back."""
    path = new_run_dir(spark, "warc")
    write_warc(page_records(spark.read.parquet(f"{source_dir}/pages.parquet")), path)
    return archived_pages(spark, path)
