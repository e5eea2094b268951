"""Jobs over a folder of corpus tables (documents, labels, pages, benchmark), one Parquet file each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinse.llm.byte_bpe import round_trip_column
from rinse.llm.contamination import contaminated_documents
from rinse.llm.labelled import in_fold
from rinse.llm.packing import pack_documents
from rinse.llm.page_text import extract_main_text
from rinse.llm.quality import fit_quality, quality_score
from rinse.llm.search import rank_documents
from rinse.llm.sharding import balanced_shards
from rinse.llm.simhash import near_duplicate_groups
from rinse.llm.toxicity import fit_toxicity, toxicity_score
from rinse.llm.url_rules import UrlRule, judge_urls
from rinse.llm.warc import capture_histories, write_archive
from rinse.llm.weighted_fingerprint import edited_fingerprints, likeness, printed
from rinse.session import materialize, scratch_path

#: The pages table doesn't say when pages were fetched; archives date all of them to the crawl.
CRAWLED_AT = "2026-01-01T00:00:00Z"

#: Addresses that the crawl keeps out or lets in.
URL_RULES = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned outside a held-out fifth of the ids."""
    docs, held_out = _table(spark, root, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = fit_quality(docs, _table(spark, root, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned outside a held-out third of the ids."""
    docs, held_out = _table(spark, root, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs, _table(spark, root, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to within three bits."""
    groups = near_duplicate_groups(_table(spark, root, "documents"), bits=3, shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``ranks`` is the rank file; by default the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = _table(spark, root, "documents").select("doc_id", round_trip_column(F.col("text"), ranks).alias("tokens"))
    return tokens.select("doc_id", "tokens.*").select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pages_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def pages_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, without its site's template."""
    return extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def pages_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and return each capture's record."""
    path = scratch_path(spark, "warc")
    write_archive(_table(spark, root, "pages"), path, CRAWLED_AT)
    return capture_histories(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in a document, with the shares of question and answer found."""
    return contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Weighted fingerprint of every document, and how near it is to an edited copy and to the next document."""
    found = edited_fingerprints(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.col("text_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        printed(F.col("prints")).alias("fingerprint"),
        printed(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def documents_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards with equal row counts in which equal texts lie together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = materialize(
        _table(spark, root, "documents").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("link"),
        )
    )
    shards = balanced_shards(docs, 16)
    return docs.join(shards, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), best=20)


def documents_packed(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in training sequences, with a checksum of each piece's ids.

    ``vocabulary`` is the word-level vocabulary file; by default the one in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, root, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")
