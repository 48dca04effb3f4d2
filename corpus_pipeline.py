"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the ``documents`` of a folder.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with all their columns; the last one adds how many words of each
document the mix takes. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, mixing, similar_documents, toxicity
from tidemark.llm.common import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    score = toxicity.toxicity(toxicity.fit_model(docs, table(spark, tables_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_undetermined(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null, empty and letterless texts."""
    identify = language.language(language.fit_model(docs, docs))
    return docs.where(identify("text")["lang"] != language.UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word n-grams are at least 80 % alike: the one with the smallest id.

    Documents are told apart by id and text, so an id that repeats loses only those texts that are copies.
    """
    row = F.xxhash64("doc_id", "text")
    groups = similar_documents.similar_groups(docs.select(row.alias("doc_id"), "text"), words=5, per_cent=80)
    ids = docs.select(row.alias("row"), F.col("doc_id").alias("id"))
    kept = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct("id", "row")).alias("first")).select("first.row")
    documents = docs.select(F.struct("*").alias("document"), row.alias("row"))
    return documents.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words from each source up to its target; documents of which none are taken go."""
    mixed = mixing.mix(docs, whole=True).where("taken > 0")
    columns = [F.col("document").getField(c).alias(c) for c in docs.columns if c != "words_taken"]
    return mixed.select(*columns, F.col("taken").alias("words_taken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the folder's ``documents`` to the mixed corpus."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
