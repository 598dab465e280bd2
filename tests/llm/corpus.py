"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow
import pyarrow.parquet

from tablecare.sources.working import inline_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "key rank leak more score label lot value shard copies rate fingerprint component n_tokens".split()

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung keit ich ä ö ü ß ver zu pf".split(),
    "ru": "то на ко ра ли ст ов ен ми да".split(),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def prose(seed, words, lang="en"):
    """Generate deterministic text from pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    pseudo_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=words - 1)
    return "".join(
        word + separator for word, separator in zip(pseudo_words, [*separators, "."])
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank and very long texts, special characters, and null, extreme and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, prose(5, 60)),
        (5, prose(5, 60)),
        (5, prose(6, 60)),
        (None, prose(5, 60)),
        (None, prose(7, 40)),
        (None, None),
        (6, prose(7, 40)),
        (
            7,
            "İstanbul STRASSE ß\u00a0x\u2003y\x85z\x1c \x00 😀😀 中文，没有空格。 it's <|endoftext|> 12,5.",
        ),
        (8, "x" * 70_000),
        (9, prose(9, 220_000)),
        (10, "again " * 3_000),
        (2**63 - 1, prose(6, 60)),
        (-(2**63), "again " * 20),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    return inline_rows(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES],
        "map(1, 2) AS `odd.name`",
    )


def max_task_row_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(df.selectExpr("spark_partition_id()").collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def write_corpus(data_dir, **tables):
    """Write all four corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, column_types in SCHEMAS.items():
        arrow_table = pyarrow.Table.from_pylist(
            tables.get(name, []), pyarrow.schema(column_types)
        )
        pyarrow.parquet.write_table(arrow_table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def read_table(data_dir, name):
    return pyarrow.parquet.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
