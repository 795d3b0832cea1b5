"""Jobs that run each operator on the full ``documents`` or ``pages`` table of a data directory.

The jobs return one narrow row per document, with digests in place of large outputs, so that runs
can be audited and compared. Call the operators directly to get the texts, ids and spans.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.llm import bpe
from metriclode.llm.columns import text_or_empty, remove_whitespace
from metriclode.llm.exact_dedup import mark_exact_duplicates
from metriclode.llm.filter_audit import audit_filters
from metriclode.llm.html_extraction import extract_main_text
from metriclode.llm.katz import fit_katz, score_corpus
from metriclode.llm.language_id import fit_language_identifier, identify_languages
from metriclode.llm.mixing import mix_sources
from metriclode.llm.near_dedup import find_near_duplicates
from metriclode.llm.quality import assess_quality
from metriclode.llm.secret_scan import CREDENTIAL, SECRET_KINDS, scan_secrets
from metriclode.llm.token_alignment import align_tokenizers
from metriclode.llm.token_shards import read_token_shards, write_token_shards
from metriclode.llm.tokenizer_pair import TokenizerPair
from metriclode.llm.web_archive import archive_pages, read_pages
from metriclode.llm.word_ids import encode_corpus
from metriclode.operators.skew import repartition_small_scan
from metriclode.sources.tables import get_table_location
from metriclode.sources.workspace import resolve_output_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_scan(
        spark.read.parquet(get_table_location(data_dir, "documents"))
    )


def read_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return repartition_small_scan(
        spark.read.parquet(get_table_location(data_dir, "pages"))
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using the wrapper inferred for its host."""
    return extract_main_text(read_web_pages(spark, data_dir))


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with more balanced sources, one row per document occurrence."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mix_sources(docs).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_texts(docs, vocabulary, keep_text=False, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_md5")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus.

    Documents with a null ``doc_id`` belong to no fold and are held out.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    corpus = encode_corpus(docs, is_training=_assign_fold(10) != 0)
    return score_corpus(corpus, fit_katz(corpus)).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.vocabulary.frequencies.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate line count and ``kept`` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return assess_quality(docs).drop("text", "source", "clean_text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: its representative, size and text digest."""
    digest = F.sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    docs = read_documents(spark, data_dir).select("doc_id", "text", digest)
    marked = mark_exact_duplicates(docs, keep_text=False)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token shards and read back each document's offset and CRC."""
    folder = resolve_output_folder(spark, output_dir, "token_shards")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_shards(read_documents(spark, data_dir), folder, tokenizer_path)
    shards_df = read_token_shards(spark, folder)
    return shards_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash those of known formats."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    known_format_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != CREDENTIAL
    )
    return scan_secrets(docs, keep_text=False).select(
        "doc_id",
        *(count_secrets(kind) for kind in SECRET_KINDS if kind != CREDENTIAL),
        F.sha2(format_spans(known_format_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_max("secrets.cost").alias("max_log10_guesses"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on two thirds of the corpus.

    Documents with a null ``doc_id`` belong to no fold and are held out.
    """
    held_out = F.coalesce(_assign_fold(3) == 1, F.lit(True)).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out)
    model = fit_language_identifier(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model, keep_text=False).drop(
        "probabilities"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads, and read back each record's metadata."""
    folder = resolve_output_folder(spark, output_dir, "web_archive")
    archive_pages(read_web_pages(spark, data_dir), folder)
    return read_pages(spark, folder, with_html=False).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what five filters remove per source and filter order, also against ``labels``."""
    labels = spark.read.parquet(get_table_location(data_dir, "labels"))
    return audit_filters(read_documents(spark, data_dir), labels)


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers; return per-document token, group and link counts and link frequency."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_FILE)
    )
    aligned = align_tokenizers(
        read_documents(spark, data_dir), TokenizerPair.read(*paths)
    )
    array_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "group_ends",
        "n_links": "link_counts",
        "n_best": F.array_remove("link_is_best", False),
    }
    return aligned.documents().select(
        F.col("doc_id").cast("long"),
        *(
            F.size(column).cast("long").alias(name)
            for name, column in array_columns.items()
        ),
        F.aggregate("link_counts", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "count_sum"
        ),
        F.when(F.col("groups") == "", "")
        .otherwise(F.sha2("groups", 256))
        .alias("groups_sha256"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
