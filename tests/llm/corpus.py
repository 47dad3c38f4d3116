"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadloom.llm.batches import arrow_schema

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
ITEM_SCHEMA = "item_id BIGINT, text STRING"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "serial",
        "digest",
        "kept",
        "group_size",
        "node",
        "component",
        "score",
        "size",
        "copies",
        "ids",
    ),
    *("parts", "record", "vector", "payload", "owner", "start", "count", "a.b"),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma né or pü qua ri so tan ul ver".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def tokenize_terms(text: str | None) -> list[str]:
    """Tokenize a text into the terms used by the indexes."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        (-1, None, "a"),
        (-2, "", None),
        (-3, " \n\t", "b"),
        (None, generate_text(901, 30), "a"),
        (None, None, None),
        *[(-4, generate_text(902, 40), "b")] * 3,
        (-5, generate_text(903, 20), "a"),
        (-5, generate_text(904, 25), None),
        (-6, generate_text(905, 60_000), "b"),
        (-7, "x" * 20_000, "a"),
        (-8, "😀 漢字 é \x00", ""),
    ]


def table(
    spark, rows: list[tuple], schema_ddl: str = DOCUMENT_SCHEMA, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with at most ``partitions`` partitions and extra columns to test for name collisions."""
    schema = arrow_schema(schema_ddl)
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    df = df.coalesce(partitions)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in the same order as ``tests.compare.collect_sorted``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
