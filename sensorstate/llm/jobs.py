"""Ready-made jobs over the text tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstate.llm import (
    credentials,
    decontaminate,
    html_text,
    importance,
    language_id,
    passages,
    quality,
    segmentation,
    sharding,
    simhash,
    token_alignment,
    url_rules,
    warc,
)
from sensorstate.llm.lattice import Vocabulary
from sensorstate.llm.shared import saved_table, table
from sensorstate.session import new_work_dir


def pieces() -> Vocabulary:
    """The public SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out() -> F.Column:
    """Documents that no language model may learn from: one third, by the hash of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_model(documents: DataFrame) -> language_id.LanguageModel:
    return language_id.train(documents.where(~held_out()), pieces())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    found = language_id.identify(documents, language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over 3-word shingles and the group it is linked to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, most_bits=3)
    return found.select("doc_id", F.format_string("%016x", "fingerprint").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across documents: where to cut each one, and the document that keeps it."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place there and how alike the two are."""
    return decontaminate.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segmentation.segmentations(table(spark, data_dir, "documents"), pieces(), samples=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"))
    found = sharding.byte_shards(rows, 8, size="size", group="same", key="doc_id")
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the Zstandard WARC archives that the pages are written to."""
    path = new_work_dir(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "fault")


HOST_RULES = [
    url_rules.HostRule("net", "/", "block"),
    url_rules.HostRule("example.net", "/en/", "allow"),
    url_rules.HostRule("example.com", "/de/", "block"),
    url_rules.HostRule("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page's URL; pages labelled toxic or of low quality teach the mined rules.

    Labels belong to documents.  The number in a page's path is the id of the document it shows.
    """
    pages, labels = table(spark, data_dir, "pages"), table(spark, data_dir, "labels")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    shown = F.regexp_extract(url_rules.path("url"), r"^/[^/]+/(\d+)", 1).try_cast("long")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select("url", F.coalesce(unwanted, F.lit(False)).alias("unwanted"))
    return url_rules.verdicts(pages, HOST_RULES, url_rules.mine(labelled, "url", "unwanted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and what its site repeats."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html", url_rules.host("url").alias("host"))
    return html_text.extract(pages, "host").select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every document, and whether it is kept by fixed limits and a decision list learned from labels."""
    counts = saved_table(quality.counted(table(spark, data_dir, "documents")))
    labels = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    # Texts that fail the fixed limits need no rule.
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = quality.learn(counts.where(~failed).join(labels, "doc_id"))
    judged = counts.withColumns({"base_failed": failed, "rule": quality.matched(rules)})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: fixed forms, and values after a credential's name that are hard to guess."""
    return credentials.scanned(table(spark, data_dir, "documents"), credentials.ranked_words(pieces()))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark, with every document's weight."""
    return importance.resampled(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model cover every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    tokens = token_alignment.byte_level_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    return token_alignment.aligned(table(spark, data_dir, "documents"), tokens, model)
