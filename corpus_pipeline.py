"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it leaves, with the columns of
the ``documents`` table; the last one returns token ids. Every stage's result is written to the shared
folder and read back, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, importance, mixing, overlap_join, repeated_passages
from tessera.llm.jobs import byte_bpe_file
from tessera.llm.stored import stored
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk and toxic documents, judged by the labelled ones.

    Null and empty texts stay, repeated rows stay or go together, and an empty table stays empty.
    """
    return importance.resample(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows that repeat a document with its id are such a group too. Rows with the same id but different
    texts all stay, and a row without an id stays only if no similar one has an id. Null and empty
    texts are similar to nothing.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    groups = stored(overlap_join.jaccard_components(docs.select(row.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row"))
                    .agg(F.min("component_id").alias("component"), F.count("*").alias("n")), "document-groups")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    firsts = docs.select(row, "doc_id").join(groups, "row").groupBy("component").agg(first)
    extra = stored(groups.join(firsts, "component").where("row <> first.row").select("row"), "similar-documents")
    kept = docs.select(row, F.struct("*").alias("document")).join(extra, "row", "left_anti")
    repeated = groups.where("n > 1").select("row")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "row", "left_anti").union(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too.

    Documents of which nothing is left go. Null and empty texts and documents without an id stay as
    they are; of rows with the same id, none cuts another.
    """
    return repeated_passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights.

    Documents without a source form one of their own, and rows with the same id are taken together.
    """
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining row; null and empty texts have none."""
    return bpe.encode(docs, byte_bpe_file())


STAGES = [
    ("importance resampling", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
