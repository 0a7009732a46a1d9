"""Corpus jobs over the landed tables ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from . import (
    decontamination,
    exact_dedup,
    extraction,
    fingerprints,
    language,
    line_dedup,
    packing,
    quality,
    search,
    simhash_dedup,
    toxicity,
    whitening,
)
from .shared import cut_lineage, held_out, id_text, read_table, text_hash


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines removed that many pages of its source repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate_lines(docs, site="source")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    printed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", printed.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with near-duplicates of each other apart."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    groups = simhash_dedup.near_duplicate_groups(docs).select(id_text(F.col("doc_id")).alias("id"), "text_key", "component_id")
    groups = cut_lineage(groups.distinct())
    # Only groups of several texts matter; without the others the list can mostly be broadcast, which leaves the texts in place.
    several = groups.groupBy("component_id").count().filter("count > 1").select("component_id")
    copies = broadcast_if_small(cut_lineage(groups.join(several, "component_id", "left_semi")))
    rows = docs.withColumns({"id": id_text(F.col("doc_id")), "text_key": text_hash(F.col("text"))})
    return packing.pack(rows.join(copies, ["id", "text_key"], "left"), "source", F.col("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    rows = docs.select(
        "doc_id",
        id_text(F.col("doc_id")).alias("id"),
        text_hash(F.col("text")).alias("text_key"),
        F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"),
    ).join(found, ["id", "text_key"], "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the document was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", language.language_of(language.fit(docs), docs).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the nearest labelled examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    found = docs.select("doc_id", toxicity.toxicity_of(index, docs).alias("f"))
    flagged = (F.col("f.score") >= 0.3).cast("int").alias("predicted")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "f.score", flagged, "f.evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristic votes over all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    _, scorer = quality.train(docs)
    return quality.score(docs, scorer)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract(read_table(spark, data_dir, "pages"))


def best_documents_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def text_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text is kept: the one with the largest id."""
    return exact_dedup.owners(read_table(spark, data_dir, "documents"), largest=True)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each, learned from each distinct embedding once.

    Entries are first made whole numbers (64 steps to one, moved to be positive), so that sums over any
    number of rows are exact. Embeddings that are null, hold null or non-finite entries, or
    have another length than most are left out.
    """
    return whitening.whitened_steps(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", components=16)
