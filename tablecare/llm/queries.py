"""Queries that apply each operator to the corpus tables in a directory. Each query takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2

from tablecare.llm.decontamination import find_leaks
from tablecare.llm.language import fit_language_model
from tablecare.llm.learning import in_fold
from tablecare.llm.line_quality import fit_line_model, label_lines
from tablecare.llm.mixing import FittedMixture, Mixture, fit_domain_model, fit_mixture
from tablecare.llm.near_duplicates import find_duplicate_groups
from tablecare.llm.repeated_passages import remove_repeats
from tablecare.llm.token_counts import apply_edits, count_tokens
from tablecare.llm.token_files import TokenFiles
from tablecare.llm.tokenizing import TokenizerFile
from tablecare.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from tablecare.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder

END_OF_DOCUMENT = 0

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

LANGUAGE_MIXTURE = Mixture({"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15})

# Test folds held out from training to measure each model's accuracy, as (remainder, modulus).
_LANGUAGE_TEST_FOLD = (2, 4)
_TOXICITY_TEST_FOLD = (0, 5)


def load_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Load a corpus table from ``data_dir``."""
    return InputFolder(spark, data_dir).as_found(table_name)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    edits: DataFrame | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count each document's tokens before and after ``edits``, and the characters encoded for the latest count."""
    docs = load_corpus_table(spark, data_dir)
    tokenizer = TokenizerFile.read(tokenizer_path)
    counts = count_tokens(docs, tokenizer)
    if edits is not None:
        counts = apply_edits(counts, edits, tokenizer, skewed_like=docs)
    original_count = (col("n_tokens") - col("token_change")).alias("n_tokens")
    return counts.select(
        "doc_id",
        original_count,
        col("n_tokens").alias("n_tokens_edited"),
        "n_edits",
        "chars_encoded",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, and where."""
    return find_leaks(
        load_corpus_table(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a SHA-256 digest of each remaining text."""
    cleaned = remove_repeats(load_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents, and return per-document metadata read back from the files."""
    return write_token_files(
        load_corpus_table(spark, data_dir), output_dir, tokenizer_path
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = load_corpus_table(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_TEST_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a fifth of the documents are ``held_out`` from training."""
    docs = load_corpus_table(spark, data_dir)
    score = train_toxicity_model(
        docs, load_corpus_table(spark, data_dir, "labels")
    ).score("text")
    scored = docs.select(
        "doc_id", in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    redirects: DataFrame | None = None,
    rules: Sequence[UrlRule] = URL_RULES,
) -> DataFrame:
    """Classify each page as allowed or blocked, based on its own URL and its aliases."""
    return classify_pages(load_corpus_table(spark, data_dir, "pages"), rules, redirects)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_duplicate_groups(load_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate lines, and whether it passes the quality filter."""
    docs = load_corpus_table(spark, data_dir)
    model = fit_line_model(
        label_lines(docs, load_corpus_table(spark, data_dir, "labels"))
    )
    return docs.select("doc_id", model.assess("text").alias("quality")).select(
        "doc_id", "quality.*"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each domain its target share of tokens."""
    return fit_domain_mixture(load_corpus_table(spark, data_dir)).rates()


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, excluding the labels in the test fold."""
    return fit_toxicity_model(docs, labels.filter(~in_fold(*_TOXICITY_TEST_FOLD)))


def fit_domain_mixture(
    docs: DataFrame,
    label_col: str = "lang",
    mixture: Mixture = LANGUAGE_MIXTURE,
    tokenizer_path: str | None = None,
) -> FittedMixture:
    """Train a domain classifier on the documents' ``label_col``, then fit sampling rates for the target mixture."""
    model = fit_domain_model(docs, docs, label_col)
    token_count = TokenizerFile.read(tokenizer_path).token_count("text")
    return fit_mixture(
        docs, token_count, model.posteriors("text"), model.domains, mixture
    )


def write_token_files(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token files under ``output_dir``, and read back each document's offset, length and checksum."""
    files = TokenFiles(
        docs.sparkSession, f"{OutputFolder(docs.sparkSession, output_dir).path}/tokens"
    )
    files.write(docs, TokenizerFile.read(tokenizer_path), END_OF_DOCUMENT)
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
