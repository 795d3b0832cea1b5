"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the ``documents`` schema.

Every stage returns an empty result for empty input and passes extra columns through regardless of
their names. Texts are never truncated, so task memory must hold several copies of the longest one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.llm import bpe, jobs
from metriclode.llm.batches import SMALL_BATCH_CONF
from metriclode.llm.columns import PassthroughColumns, text_or_empty
from metriclode.llm.exact_dedup import drop_exact_duplicates
from metriclode.llm.mixing import mix_sources
from metriclode.llm.near_dedup import drop_near_duplicates
from metriclode.llm.quality import filter_by_quality
from metriclode.operators.skew import repartition_small_scan
from metriclode.sources.files import save_table
from metriclode.sources.workspace import (
    configured,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

# Executor heaps reach their maximum size by the last stage, leaving little memory for Python.
_TOKENIZER_CACHE_BYTES = 20 << 20


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate-heavy documents, and strip boilerplate from the rest.

    Null and empty texts count as short. Duplicate rows are kept or dropped together.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source", "n_chars")
    cleaned_df = filter_by_quality(passthrough.rows)
    return passthrough.restore(
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Null text is treated as empty. Fully identical rows are also reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Null ids sort last, null and blank texts form one cluster, and identical rows reduce to one.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sampled copy.

    Null is treated as a separate source. Duplicate rows are kept or dropped together.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    return passthrough.restore(mix_sources(passthrough.rows))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips``.

    Existing columns with those names are overwritten. Null or empty text yields no tokens, and
    duplicate rows are kept. The result is materialized here so that the reduced batch size applies
    only to this stage.
    """
    base_vocabulary = bpe.Vocabulary.read(jobs.resolve_tokenizer_path(jobs.RANK_FILE))
    vocabulary = replace(base_vocabulary, memo_bytes=_TOKENIZER_CACHE_BYTES)
    passthrough = PassthroughColumns(docs, "text")
    encoded_df = bpe.encode_texts(
        passthrough.rows, vocabulary, decode=True
    ).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trips": F.col("decoded") == text_or_empty().cast("binary"),
        }
    )
    with configured(spark, SMALL_BATCH_CONF):
        materialized_df = materialize(encoded_df.drop("text", "decoded"))
    return passthrough.restore(
        materialized_df, ("token_ids", "n_tokens", "round_trips")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage and read back, so losing an
    executor never recomputes an earlier stage. The session configuration is left unchanged.
    """
    docs = jobs.read_documents(spark, sf_dir)
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = repartition_small_scan(
                save_table(stage(spark, docs, sf_dir), folder.path)
            )
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return spark.read.parquet(folder.path)
