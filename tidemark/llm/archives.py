"""Web archives: write pages as WARC, and make whole-file gzip archives seekable.

An archive that was gzipped as one stream can only be read from its start. The
normaliser inflates such a file once, writes every record as a gzip member of
its own and notes where each member lies. With that index any record can be
read alone, and a table of records can be read in parallel.

Archives written here hold one record a page. Of pages with the same payload of
at least ``revisit_bytes`` bytes, the one with the smallest id keeps it as a
response; the others are revisits that refer to it. A null page is an empty
response. A page without id keeps its payload unless an equal page has an id.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table
from tidemark.sources.files import open_store, qualified
from tidemark.sources.lake import workspace

CHUNK = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORD = "record_id string, record_type string, refers_to string, digest string, payload binary"


def with_revisits(pages: DataFrame, revisit_bytes: int = 100) -> DataFrame:
    """``page_id``, ``url``, ``html``, its ``digest``, and ``refers_to`` for pages that repeat another one's payload."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    large = F.octet_length("html") >= revisit_bytes
    firsts = pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select(F.col("digest").alias("of"), "first_id")
    # Small pages never match; a key of their own keeps a common one, such as the empty page, off a single task.
    key = F.when(large, F.col("digest")).otherwise(F.concat(F.lit("small "), F.coalesce(F.col("page_id").cast("string"), F.col("url"), F.lit(""))))
    joined = pages.withColumn("of", key).join(firsts, "of", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return joined.select("page_id", "url", "html", "digest", F.when(again, F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write pages from ``with_revisits`` as WARC files, each gzipped as one stream."""

    def name(page_id):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The text writer ends each record with the line feed that closes it.
    record = F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    pages.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


class _Inflated:
    """A gzip file of one or more members as a stream of plain bytes, a chunk at a time."""

    def __init__(self, source):
        self.source, self.inflater, self.plain = source, zlib.decompressobj(31), b""
        self.begun = False

    def more(self) -> bool:
        """Append the next plain bytes; false at the end of the file."""
        size = len(self.plain)
        while len(self.plain) == size:
            data = self.inflater.unconsumed_tail or self.inflater.unused_data or self.source.read(CHUNK)
            if not data:
                if not self.inflater.eof and self.begun:
                    raise ValueError("the archive ends within a gzip member")
                return False
            if self.inflater.eof:
                self.inflater = zlib.decompressobj(31)
            self.begun = True
            self.plain += self.inflater.decompress(data, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes | None:
        seen = 0
        while (at := self.plain.find(mark, seen)) < 0:
            seen = max(len(self.plain) - len(mark) + 1, 0)
            if not self.more():
                if self.plain.strip():
                    raise ValueError("the archive ends within a record's header")
                return None
        found, self.plain = self.plain[: at + len(mark)], self.plain[at + len(mark) :]
        return found

    def exactly(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.plain and not self.more():
                raise ValueError("the archive ends within a record")
            part, self.plain = self.plain[:size], self.plain[size:]
            size -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").strip().split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def _rewrite(source_path: str, target_path: str) -> Iterator[tuple]:
    """Copy one archive record by record, each as its own gzip member; yields the index."""
    store, inner = open_store(source_path)
    target_store, target = open_store(target_path)
    with store.open_input_stream(inner, compression=None) as source, \
            target_store.open_output_stream(target, compression=None) as out:
        plain, offset = _Inflated(source), 0
        while (head := plain.until(b"\r\n\r\n")) is not None:
            head = head.lstrip()
            fields = _fields(head)
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            length = out.write(packer.compress(head)) or 0
            for part in plain.exactly(int(fields["content-length"]) + 4):
                length += out.write(packer.compress(part)) or 0
            length += out.write(packer.flush()) or 0
            yield target_path, offset, length, fields.get("warc-record-id"), fields.get("warc-type")
            offset += length


def normalise(spark: SparkSession, archives: str, target: str) -> DataFrame:
    """Rewrite every archive in a folder with one gzip member a record; returns the offset index, saved as ``target/index``.

    A file is one task, since its stream has one start. Every attempt writes a
    file of its own and only a finished attempt's rows reach the index, so a
    repeated task leaves at most a file that nothing points to. An archive that
    was cut off raises, wherever the cut is.
    """
    target = qualified(spark, target)
    store, inner = open_store(target)
    store.create_dir(inner, recursive=True)
    files = spark.read.format("binaryFile").load(archives).where("length > 0").select("path")
    files = files.repartition(max(1, files.count()), "path")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for row in _rewrite(path, f"{target}/{uuid.uuid4().hex}.warc.gz"):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
                        rows = []
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    files.mapInPandas(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index names, each from its own place."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for path, members in batch.groupby("archive", sort=False):
                store, inner = open_store(path)
                with store.open_input_file(inner) as source:
                    for offset, length in zip(members["offset"], members["length"]):
                        source.seek(offset)
                        head, _, block = zlib.decompress(source.read(length), 31).partition(b"\r\n\r\n")
                        fields = _fields(head)
                        payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
                        rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
                                     fields.get("warc-payload-digest"), payload))
                        size += len(payload)
                        if size > 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
                            rows, size = [], 0
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return index.select("archive", "offset", "length").mapInPandas(read, RECORD)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable and report each page as read back from them."""
    folder = workspace(spark, "archives")
    write_archives(with_revisits(table(spark, tables_dir, "pages")), f"{folder}/whole")
    records = read_records(normalise(spark, f"{folder}/whole", f"{folder}/members"))

    def page(column: str):
        return F.expr(f"try_cast(regexp_extract({column}, 'urn:page:(-?[0-9]+)', 1) as bigint)")

    found = saved(records.select(
        page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        F.regexp_replace("digest", "^sha256:", "").alias("said")), "archived-pages")
    responses = found.where("record_type = 'response'")
    kept = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("said"),
                            F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        kept.distinct(), ["refers_to", "said"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).union(revisits.select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"),
        "record_type", "refers_to"))
