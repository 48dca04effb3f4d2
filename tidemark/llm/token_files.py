"""Token counts from flat token files: a scan for end-of-document identifiers.

A token file is nothing but little-endian identifiers, one document after the
other, each closed by an end mark; there is no index. Files are read in blocks.
Within a block one vector comparison finds all end marks. A document belongs to
the block in which it starts, and one that runs on ends at the first end mark of
a later block, which a scan over one row a block finds.

The end mark is 0, and token ids are stored plus one. A document can open with
a header of a fixed number of identifiers, such as its id, that is returned and
not counted. Empty documents count 0 tokens. Tokens after a file's last end
mark are a document of their own that was never closed (``closed`` is false).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table, text_batches
from tidemark.sources.files import open_store
from tidemark.sources.lake import workspace

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIGITS, BITS = 5, 13


def key_header(key: int | None) -> list[int]:
    """A 64-bit key as five identifiers of 13 bits each, plus one; null is five times the next larger one."""
    if key is None:
        return [(1 << BITS) + 1] * DIGITS
    return [((int(key) & (1 << 64) - 1) >> BITS * i & (1 << BITS) - 1) + 1 for i in range(DIGITS)]


def header_key(header: Column) -> Column:
    """The key that ``key_header`` wrote."""
    key = F.lit(0).cast("long")
    for i in range(DIGITS):
        key = key.bitwiseOR(F.shiftleft((header[i] - 1).cast("long"), BITS * i))
    return F.when(header[0] <= 1 << BITS, key)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    store, inner = open_store(path)
    with store.open_input_stream(inner) as source:
        lines = source.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def write_token_files(docs: DataFrame, path: str, ranks: dict[bytes, int]) -> None:
    """Tokenise ``text`` and write 16-bit token files; each document opens with its ``doc_id`` as a header.

    The text writer stores each row's bytes and then its line separator, which
    here is the end mark, so the files are written and committed like any table.
    """
    if max(ranks.values(), default=0) >= (1 << 16) - 1:
        raise ValueError("16-bit token files hold ids up to 65,534")

    @F.pandas_udf("binary")
    def tokenise(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        import tiktoken

        encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for keys, texts in batches:
            yield pd.Series([np.array(key_header(k) + [t + 1 for t in encode(text or "")], "<u2").tobytes()
                             for k, text in zip(keys.tolist(), texts)])

    text_batches(docs.sparkSession)
    key = F.col("doc_id").cast("string")
    rows = docs.select(key.alias("key"), "text").select(tokenise("key", "text").cast("string").alias("value"))
    rows.write.option("lineSep", "\0\0").text(path)


def scan_documents(spark: SparkSession, files: str, header: int = 0, width: int = 2, block: int = 1 << 23) -> DataFrame:
    """``file``, ``start``, ``header``, ``n_tokens`` and ``closed`` of every document in flat token files.

    ``width`` is the size of an identifier in bytes, ``block`` how many
    identifiers are read at a time, ``start`` the document's first identifier.
    """
    found = spark.read.format("binaryFile").load(files).where("length > 0").select("path", (F.col("length") / width).cast("long").alias("n"))
    blocks = found.select("path", "n", F.explode(F.expr(f"sequence(0L, n - 1, {block}L)")).alias("at"))
    blocks = blocks.repartition(max(1, blocks.count()), "path", "at")
    schema = "file string, at long, start long, header array<int>, stop long, first_stop long, n long"
    columns = [c.split()[0] for c in schema.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, n, at in batch.itertuples(index=False, name=None):
                # One identifier before the block shows whether a document starts with it; a header may run past its end.
                low, high = max(at - 1, 0), min(at + block + header, n)
                store, inner = open_store(path)
                with store.open_input_file(inner) as source:
                    source.seek(low * width)
                    ids = np.frombuffer(source.read((high - low) * width), f"<u{width}")
                stops = np.flatnonzero(ids == 0) + low
                starts = np.concatenate([[0] if at == 0 else [], stops + 1]).astype(np.int64)
                starts = starts[(starts >= at) & (starts < min(at + block, n))]
                inside = stops[(stops >= at) & (stops < at + block)]
                next_stop = np.searchsorted(inside, starts)
                stop = np.append(inside, -1)[next_stop]
                heads = [ids[s - low : s - low + header].astype(np.int32) for s in starts]
                yield pd.DataFrame({"file": path, "at": at, "start": np.append(starts, -1), "header": [*heads, None],
                                    "stop": np.append(stop, -1), "first_stop": inside[0] if len(inside) else n, "n": n})[columns]

    rows = saved(blocks.mapInPandas(scan, schema), "documents-in-blocks")
    whole = rows.where("start >= 0 and stop >= 0").select("file", "start", "header", "stop", F.lit(True).alias("closed"))
    # One row a block: the first end mark in any later block of the file. Long files are scanned in stretches first.
    summary = rows.where("start < 0").select("file", "at", "first_stop", "n", F.expr(f"at div {block * 4096}").alias("stretch"))
    closing = F.when(F.col("first_stop") < F.col("n"), F.col("first_stop"))
    later = Window.rowsBetween(1, Window.unboundedFollowing)
    stretches = summary.groupBy("file", "stretch").agg(F.min(closing).alias("first"))
    beyond = stretches.select("file", "stretch", F.min("first").over(later.partitionBy("file").orderBy("stretch")).alias("beyond"))
    nearby = summary.withColumn("nearby", F.min(closing).over(later.partitionBy("file", "stretch").orderBy("at")))
    next_stop = nearby.join(beyond, ["file", "stretch"]).select("file", "at", F.coalesce("nearby", "beyond").alias("later_stop"))
    open_ = rows.where("start >= 0 and stop < 0").join(next_stop, ["file", "at"]).select(
        "file", "start", "header", F.coalesce("later_stop", "n").alias("stop"), F.col("later_stop").isNotNull().alias("closed"))
    n_tokens = F.greatest(F.col("stop") - F.col("start") - header, F.lit(0))
    return whole.union(open_).select("file", "start", "header", n_tokens.alias("n_tokens"), "closed")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, then count each one's tokens from the files alone.

    ``vocabulary`` is a rank file of a byte-level tokenizer, by default the
    multilingual one in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    folder = workspace(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, ranks)
    return scan_documents(spark, folder, header=DIGITS).select(header_key(F.col("header")).alias("doc_id"), "n_tokens")
