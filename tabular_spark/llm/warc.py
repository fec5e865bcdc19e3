"""WARC archives as a Spark data source, and archives of pages in which a repeated payload is kept once.

    spark.dataSource.register(WarcDataSource)
    spark.read.format("warc").load(folder).where("type = 'response'")

Each file is a partition. Readers parse the headers of a record first; a record that the filters on headers turn away,
and any payload that isn't asked for, is stepped over without being inflated.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from tabular_spark.llm.rows import attach_by_key, field, freeze, row_identity, whole_rows
from tabular_spark.session import scratch_path
from tabular_spark.sources.tables import read_table

# Columns and the headers they are kept in. ``payload_bytes`` is the length that the HTTP header gives, so a revisit
# has that of the payload it refers to; its own ``payload`` is null.
HEADERS = {"record_id": "WARC-Record-ID", "type": "WARC-Type", "uri": "WARC-Target-URI", "date": "WARC-Date",
           "digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = "record_id string, type string, uri string, date string, digest string, refers_to string, payload_bytes long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _folder(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder that is given with its scheme."""
    scheme, colon, rest = path.partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    if not colon or scheme not in {"file", "hdfs", "viewfs", "s3", "gs", "gcs", "abfs", "abfss"}:
        raise ValueError(f"{path}: the folder needs a scheme, such as s3a:// or hdfs://")
    return pafs.FileSystem.from_uri(f"{scheme}://{rest.removeprefix('//')}")


def _with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` as Spark reads it: one without a scheme is on Spark's default file system."""
    if ":" in path.split("/")[0]:
        return path
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def _line(value: object) -> str:
    """A header value on one line: blanks for control characters."""
    return "".join(c if c >= " " and c != "\x7f" else " " for c in str(value))


def gzip_member(head: bytes, body: bytes, level: int = 1) -> bytes:
    """One record as a gzip member of two deflate blocks, headers and body.

    The extra field ``sl`` holds the lengths of both, packed, so that a reader can inflate the headers alone and step over the rest.
    """
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    first = deflate.compress(head) + deflate.flush(zlib.Z_FULL_FLUSH)
    rest = deflate.compress(body) + deflate.flush()
    extra = b"sl" + struct.pack("<HQQ", 16, len(first), len(rest))
    check = struct.pack("<II", zlib.crc32(body, zlib.crc32(head)), (len(head) + len(body)) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + first + rest + check


def format_record(row: dict) -> bytes:
    """A response or revisit record with its HTTP header, as a gzip member."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n").encode()
    names = [(HEADERS[c], row[c]) for c in HEADERS if row[c] is not None]
    if row["type"] == "revisit":
        names.append(("WARC-Profile", REVISIT_PROFILE))
    names += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(payload))]
    head = "WARC/1.1\r\n" + "".join(f"{n}: {_line(v)}\r\n" for n, v in names) + "\r\n"
    return gzip_member(head.encode() + http, payload + b"\r\n\r\n")


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _split(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and the rest of a record that has at least all its headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _parse(head)
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, {}, rest
    http, _, body = rest.partition(b"\r\n\r\n")
    return headers, _parse(http), body


def _inflate_member(file: pa.NativeFile, start: int) -> bytes:
    """The whole gzip member at ``start``; the file is left behind it."""
    file.seek(start)
    inflate, data, read = zlib.decompressobj(31), [], 0
    while not inflate.eof:
        chunk = file.read(1 << 16)
        if not chunk:
            raise EOFError("the archive ends inside a record")
        read += len(chunk)
        data.append(inflate.decompress(chunk))
    file.seek(start + read - len(inflate.unused_data))
    return b"".join(data)


def read_records(file: pa.NativeFile, wanted: dict[str, tuple], payloads: bool) -> Iterator[dict]:
    """Records of a file whose header columns have one of the ``wanted`` values, with payloads if they are asked for.

    Archives from elsewhere, compressed record by record, lack the field ``sl`` and are inflated in full.
    """
    while start := file.read(12):
        at = file.tell() - len(start)
        if start[:3] != b"\x1f\x8b\x08":
            raise ValueError("not a gzip member; archives must be compressed record by record")
        extra = file.read(struct.unpack("<H", start[10:])[0]) if start[3] & 4 else b""
        if known := len(extra) == 20 and extra[:2] == b"sl":
            first, rest = struct.unpack("<QQ", extra[4:])
            inflate = zlib.decompressobj(-15)
            headers, http, body = _split(inflate.decompress(file.read(first)))
        else:
            headers, http, body = _split(_inflate_member(file, at))
        row = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
        keep = all(row[c] in values for c, values in wanted.items())
        whole = keep and payloads and row["type"] != "revisit"
        if known:
            if whole:
                body = inflate.decompress(file.read(rest))
            file.seek(at + 12 + len(extra) + first + rest + 8)
        if keep:
            size = http.get("content-length", "")
            yield row | {"payload_bytes": int(size) if size.isdigit() else None, "payload": body[:-4] if whole else None}


class WarcDataSource(DataSource):
    """Folders of ``.warc.gz`` files, also in subfolders: option ``path`` with its scheme, columns as in ``SCHEMA`` or some.

    Archives that aren't compressed are refused rather than left out.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return WarcWriter(self.options["path"])


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType) -> None:
        self.folder, self.columns = folder, schema.names
        self.wanted: dict[str, tuple] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and membership on header columns; Spark applies all others, and what meets a column twice."""
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") else None
            if isinstance(f, (EqualTo, In)) and name in HEADERS and name not in self.wanted:
                self.wanted[name] = (f.value,) if isinstance(f, EqualTo) else tuple(f.value)
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        fs, folder = _folder(self.folder)
        files = fs.get_file_info(pafs.FileSelector(folder, recursive=True))
        if plain := [f.path for f in files if f.path.endswith(".warc")]:
            raise ValueError(f"{plain[0]}: archives must be compressed record by record")
        return [WarcFile(f.path) for f in sorted(files, key=lambda f: -(f.size or 0)) if f.path.endswith(".warc.gz")]

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:  # the folder has no archives
            return
        fs, _ = _folder(self.folder)
        with fs.open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted, "payload" in self.columns):
                yield tuple(row[c] for c in self.columns)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own under a hidden name; the files of the tasks that count are named at the end."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = _folder(self.folder)
        fs.create_dir(folder, recursive=True)
        path, file = f"{folder}/.{uuid.uuid4().hex}.warc.gz.part", None
        for batch in iterator:
            for i in range(batch.num_rows):
                file = file or fs.open_output_stream(path)
                file.write(format_record({"date": self.date} | batch.slice(i, 1).to_pylist()[0]))
        if file:
            file.close()
        return Written(path if file else None)

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = _folder(self.folder)
        fs.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.path:
                name = message.path.rpartition("/")[2].strip(".").removesuffix(".part")
                fs.move(message.path, f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        fs, _ = _folder(self.folder)
        for message in messages:
            if message and message.path:
                fs.delete_file(message.path)


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to a session, with filters on headers pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 1000) -> None:
    """Write a record per row into a folder of WARC files, the page in UTF-8 as payload; null counts as empty.

    Of equal payloads of ``least_bytes`` or more, the row with the largest id is the response and the others revisit
    it; rows that repeat that id too are responses. Record ids are ``urn:record:`` and the id, which a null leaves out.
    Without rows there are no files, and reading the folder gives no records.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce(field(html_col), F.lit("")), "UTF-8")
    slim = freeze(pages.select(field(id_col).alias("id"), row_identity(id_col, html_col).alias("identity"),
                               F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"),
                               F.spark_partition_id().alias("run")))
    groups = (slim.where(F.col("size") >= least_bytes).groupBy("digest", "size")
              .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = (attach_by_key(slim, groups, ["digest", "size"]).where(~F.col("id").eqNullSafe(F.col("first")))
                .select("identity", "first").distinct())
    urn = lambda i: F.concat(F.lit("<urn:record:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    page = F.encode(F.coalesce(F.col("row").getField(html_col), F.lit("")), "UTF-8")
    again = F.col("first").isNotNull()
    records = whole_rows(pages.select(*[field(c) for c in (id_col, url_col, html_col)]), id_col, html_col).join(
        revisits, "identity", "left").select(
        urn(F.col("identity.id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("type"),
        F.col("row").getField(url_col).alias("uri"), F.concat(F.lit("sha1:"), F.sha1(page)).alias("digest"),
        F.when(again, urn(F.col("first"))).alias("refers_to"), F.octet_length(page).cast("long").alias("payload_bytes"),
        F.when(~again, page).alias("payload"))
    records.write.format("warc").mode("append").save(_with_scheme(pages.sparkSession, folder))


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of a folder of WARC files; without ``payloads`` only their headers are inflated."""
    register(spark)
    columns = SCHEMA if payloads else SCHEMA.rpartition(",")[0]
    return spark.read.format("warc").schema(columns).load(_with_scheme(spark, folder))


def page_archive(spark: SparkSession, tables_root: str) -> DataFrame:
    """Archive all pages and list the records: size and digest of each payload, and which record holds it."""
    folder = scratch_path(spark, "page-archive")
    archive_pages(read_table(spark, tables_root, "pages"), folder)
    records = read_archive(spark, folder, payloads=False).where(F.col("type").isin("response", "revisit"))
    number = lambda c: F.regexp_extract(c, r"^<urn:record:(.*)>$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes",
                          F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
                          F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
