"""Jobs over whole tables of a data folder: each takes ``(spark, data_dir)`` and returns its result.

The operators return texts, files and token ids; where these are large, a job returns digests of them,
so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, class_model, collocations, importance, lexical_search, mixing, near_vectors, neighbour_graph,
                         overlap_join, repeated_passages, threshold_search, token_store, web_archive)
from tessera.sources.tables import read_table

END_OF_DOCUMENT = 2


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, without their texts."""
    kept = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return kept.drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable web archives and list the records read back from them."""
    index = web_archive.write_archive(read_table(spark, data_dir, "pages"), date="2024-01-01T00:00:00Z")
    return web_archive.read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without the passages of earlier documents."""
    rest = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), byte_bpe_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), byte_bpe_file()).cast("binary"), 256).alias("decoded_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under the class model and under single-word counts."""
    return class_model.score_texts(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, one of each kept."""
    return near_vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store and look every document up in it."""
    manifest = token_store.write_store(read_table(spark, data_dir, "documents"), byte_bpe_file(), END_OF_DOCUMENT)
    return token_store.read_store(manifest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word sequences."""
    return overlap_join.jaccard_components(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.taken_words(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbour_graph.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_like_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand firmest phrases of two and three words in every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other embeddings with the largest inner product for every fiftieth one."""
    return threshold_search.best_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
