"""From raw documents to token files: identify, deduplicate, decontaminate, mix, encode.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Nulls, blank texts, duplicate rows and empty tables are handled as documented by each operator:
texts with no letters are dropped in the first stage, and duplicate rows in the second.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.frames import checkpoint
from skyledger.llm.language import fit_language_model
from skyledger.llm.queries import export_tokens, read_table, build_default_mix
from skyledger.llm.similarity import drop_near_duplicates
from skyledger.session import get_session
from skyledger.sources.scratch import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages the corpus is labelled with."""
    return fit_language_model(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item in `sf_dir`."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of words."""
    return build_default_mix(docs).corpus()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents, including repeats, to token files and return a read-back listing."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, checkpointing each stage to Parquet.

    Token files are written to `output_dir`. If it is omitted, they are deleted when Spark exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_tokens else {}
        docs = checkpoint(stage(spark, docs, sf_dir, **options))
        release(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="where the token files go")
    arguments = parser.parse_args()
    written = run(get_session(), arguments.data_dir, arguments.output_dir)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
