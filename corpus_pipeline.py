"""Pipeline that turns raw documents into training token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
return rows of ``docs`` with their columns unchanged. Null text is treated as empty, rows with null or duplicate
ids get no special handling, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecare.llm.decontamination import drop_contaminated
from tablecare.llm.near_duplicates import drop_near_duplicates
from tablecare.llm.queries import (
    load_corpus_table,
    fit_domain_mixture,
    write_token_files,
    train_toxicity_model,
)
from tablecare.llm.toxicity import drop_toxic
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import working_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labeled documents and drop all documents it scores as toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, load_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Documents with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each domain to its target share of the input token count."""
    return fit_domain_mixture(docs).resample(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum as read back from them."""
    return write_token_files(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the last one.

    Each stage's output is written as a Parquet table under ``output_dir`` (default: a new directory in the shared one)
    and read back by the next stage. Token files are written to its ``tokens`` subdirectory, which must not exist yet.
    """
    output = OutputFolder(spark, output_dir)
    docs = load_corpus_table(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in [
        *filter_stages,
        (last_name, partial(last_stage, output_dir=output.path)),
    ]:
        with working_scope():
            docs = output[name].replace(stage(spark, docs, sf_dir))
    return docs
