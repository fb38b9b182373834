"""Queries that run each corpus operator on a directory of Parquet tables, with production settings.

The tables are `documents`, `labels`, `benchmark`, `embeddings` and `pages`. Each query reports on
every row, and returns digests in place of large outputs.
"""

import os
from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from skyledger.llm.decontamination import count_covered_words, with_benchmark_matches
from skyledger.llm.language import fit_language_model
from skyledger.llm.mixing import MixPlan, Weights, mix_sources
from skyledger.llm.neighbours import build_index
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.scoring import fit_text_model
from skyledger.llm.similarity import with_duplicate_clusters
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.toxicity import fit_severity_model
from skyledger.llm.urls import ALLOW, BLOCK, apply_url_rules
from skyledger.sources.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# URL filtering rules for the crawl, as (host, path prefix, action).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# These weights are assigned to the sources round-robin.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_PASSES = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of the documents by `source`, using the default weights and scale."""

    def assign_weights(sources: Sequence[str | None]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, array("source"), assign_weights, MIX_SCALE, MAX_PASSES)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and CRC-32.

    Without `output_dir` the files are temporary and last until Spark exits. `tokenizer_dir` defaults
    to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    output_path = output_dir or scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_path, tokenizer_path, END_ID, by_word=True)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on removing every 100-byte substring seen earlier."""
    deduplicated_df = remove_repeats(read_table(spark, sf_dir, "documents"), length=100)
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions_df = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    score = col("lang_score").alias("score")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", score
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict whether each document is toxic, and its expected severity on the `labels.toxic` scale."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    predictions_df = fit_severity_model(docs, labels).predict(docs)
    return predictions_df.select(
        "doc_id", (col("grade") > 0).alias("toxic"), "severity"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate cluster and link count, at Jaccard 0.8 on 5-word shingles."""
    clustered_df = with_duplicate_clusters(read_table(spark, sf_dir, "documents"))
    return clustered_df.select("doc_id", "class_id", "n_links")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the items it matches."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return with_benchmark_matches(docs, items, window=10).select(
        "doc_id",
        "n_words",
        count_covered_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)),
placed AS (SELECT id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                  least(len(words), 10) AS width
           FROM split),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM placed),
windows AS (SELECT id::VARCHAR AS item_id, width, next_words FROM ahead
            WHERE is_item AND len(next_words) = width),
passages AS (SELECT id, place, next_words[:w.width] AS next_words
             FROM ahead, (SELECT DISTINCT width FROM windows) w WHERE NOT is_item),
hits AS (SELECT id, item_id, place + unnest(range(width)) AS place
         FROM passages JOIN windows USING (next_words))
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY 1, 2
"""


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's log10 probability with a model trained on four fifths of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(5, 1)
    model = fit_text_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    metric_cols = "n_tokens", "n_known", train_tokens, "base_score", "score"
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), *metric_cols
    )


def token_export(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as token files; see `export_tokens`."""
    return export_tokens(
        read_table(spark, sf_dir, "documents"), output_dir, tokenizer_dir
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed, applying `URL_RULES` to its URL and its aliases."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "action"])
    )
    verdicts_df = apply_url_rules(read_table(spark, sf_dir, "pages"), rules)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count the default mix samples from each document, with its source's target."""
    mix = build_default_mix(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    )
    # Safe to broadcast: the quotas were built on the driver, with at most one source per pattern.
    quotas_df = broadcast(mix.quotas.withColumnRenamed("source", "name"))
    sampled_words = (col("size") * size("draws")).alias("taken")
    joined_df = mix.decisions().join(quotas_df, col("source").eqNullSafe(col("name")))
    return joined_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )
