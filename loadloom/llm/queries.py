"""Corpus jobs: each applies one operator, with standard settings, to full tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.llm.chat import audit_text_conversations
from loadloom.llm.decontamination import PositionalIndex
from loadloom.llm.embedding_dedup import find_duplicate_embeddings
from loadloom.llm.exact_dedup import DigestIndex, find_exact_duplicates
from loadloom.llm.lexical_search import LexicalIndex
from loadloom.llm.mixing import plan_mix
from loadloom.llm.near_dedup import find_near_duplicates
from loadloom.llm.packing import pack_documents
from loadloom.llm.quality import fit_quality_model, score_documents
from loadloom.llm.secret_scan import summarise_secrets
from loadloom.llm.tables import new_scratch_path, read_corpus
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.tokenizer import resolve_tokenizer_path
from loadloom.llm.warc import read_archives, resolve_revisits, write_archives
from loadloom.llm.whitening import quantize_and_whiten

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
INDEX_BATCHES = 3


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and identify the document to keep in each cluster."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "row_key"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and return each page's record metadata."""
    path = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path, payloads=False)).drop(
        "record_id", "refers_to_record", "url"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on a two-thirds split of the labelled IDs and score every document."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_documents(
        docs, fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more than ``limit`` tokens."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources, cycling through the weights 5, 2, 1, and return the word count sampled from each document."""
    return plan_mix(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations, then compute counts and digests of their turns and loss masks from the output."""
    return audit_text_conversations(read_corpus(spark, data_dir, "conversations"))


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find exact duplicate texts, also matching against previously indexed documents if ``index_dir`` is set."""
    index = DigestIndex(spark, index_dir) if index_dir else None
    return find_exact_duplicates(
        read_corpus(spark, data_dir, "documents"), index, batches=INDEX_BATCHES
    ).drop("row_key")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.95 and keep the smallest ID per connected component."""
    return find_duplicate_embeddings(read_corpus(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, treating the document as a repository and its source as the owner."""
    return summarise_secrets(read_corpus(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top 20 by BM25 score for each benchmark item."""
    items = read_corpus(spark, data_dir, "benchmark")
    return (
        LexicalIndex.build(read_corpus(spark, data_dir, "documents"))
        .add_pairs(items)
        .search(items)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str, slop: int = 3) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarise the matching benchmark items."""
    index = PositionalIndex.build(read_corpus(spark, data_dir, "documents"))
    return index.summarise(
        index.find(read_corpus(spark, data_dir, "benchmark"), slop=slop)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings in steps of 1/256, whiten them, and return their coordinates on the top four components."""
    return quantize_and_whiten(read_corpus(spark, data_dir, "embeddings"))
