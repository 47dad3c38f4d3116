"""Build packed training sequences from raw documents: quality filtering, deduplication, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last
preserve the document schema, including extra columns. Every stage processes text without truncation, treats null
text as empty, accepts null and duplicate IDs, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadloom.llm.exact_dedup import drop_exact_duplicates
from loadloom.llm.mixing import mix_sources
from loadloom.llm.near_dedup import drop_near_duplicates
from loadloom.llm.packing import pack_documents
from loadloom.llm.quality import drop_low_quality, fit_quality_model
from loadloom.llm.queries import INDEX_BATCHES, PACKING_VOCABULARY
from loadloom.llm.tables import read_corpus
from loadloom.llm.tokenizer import resolve_tokenizer_path
from loadloom.sources.tables import input_path
from loadloom.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the input labels. Keep all rows if there are none."""
    model = fit_quality_model(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text match, keeping one row with the largest ID per text."""
    return drop_exact_duplicates(docs, batches=INDEX_BATCHES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words. Drop blank texts."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token sequences. Return each segment with its IDs and position."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, with each stage reading the previous stage's Parquet output.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    workspace = Workspace(spark, output_dir)
    for table in ("documents", "labels"):
        workspace.pin_files(table, input_path(sf_dir, table))
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.store(name, partial(stage, spark, docs, sf_dir))
    return docs
