"""All credentials in this module are fake test data."""

import hashlib
import random
import re

import pandas as pd

from loadloom.llm import queries
from loadloom.llm.secret_scan import ReuseThresholds, find_secrets, summarise_secrets
from tests.compare import collect_sorted
from tests.llm.corpus import edge_case_documents, sort_rows, table

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
SUMMARY_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def find_base_spans(text) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def summary_of(doc_id, text) -> tuple:
    spans = find_base_spans(text)
    counts = [sum(span.startswith(kind) for span in spans) for kind in SECRET_RULES]
    return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_spans_match_reference_regex_on_fuzzed_input(spark):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "Q7" * 8,
        "ab12" * 3,
        "x",
        " ",
        "😀",
    ]
    rng = random.Random(0)
    rows = [(key, "".join(rng.choices(fragments, k=60)), "a") for key in range(300)]
    rows += [
        *edge_case_documents(),
        rows[0],
        (300, "é token=abc123 " * 5000, "b"),
        (301, "token=token: abcdef1", "b"),
    ]
    actual = summarise_secrets(table(spark, rows)).collect()
    assert sort_rows(
        [row[name] for name in SUMMARY_COLUMNS] for row in actual
    ) == sort_rows(summary_of(*row[:2]) for row in rows)
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("live")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_ownership_separates_examples_from_live_credentials(spark, without_broadcasts):
    opaque_token = "Zx9Qw3Er7Ty1Ui5Op2As8Df4Gh"
    occurrences_by_text = {
        "secret=k3v9q7z1w": [(1, "ann"), (2, "ann"), (2, "ann")],
        "secret=t0t4l7y9x": [(3, "ann"), (4, "bob"), (5, None)],
        "secret=p41r8d2yq": [(6, "ann"), (7, "bob")],
        "secret=f0rk3d7up": [(8, "ann"), (9, "ann"), (10, "ann"), (11, "bob")],
        "secret=changeme1": [(12, "ann")],
        f"é {opaque_token}": [(13, None)],
    }
    docs_df = table(
        spark,
        [
            (key, text, owner)
            for text, occurrences in occurrences_by_text.items()
            for key, owner in occurrences
        ],
    )
    secrets_df = find_secrets(docs_df, spread=ReuseThresholds(owners=3, repositories=4))
    assert collect_sorted(
        secrets_df.where("doc_id IN (1, 3, 6, 8, 12, 13)"),
        "doc_id",
        "n_repositories",
        "n_owners",
        "verdict",
    ) == [
        (1, 2, 1, "live"),
        (3, 3, 3, "example"),
        (6, 2, 2, "shared"),
        (8, 4, 2, "example"),
        (12, 1, 1, "placeholder"),
        (13, 1, 1, "live"),
    ]
    assert collect_sorted(
        summarise_secrets(docs_df).where("doc_id IN (1, 3, 13)"),
        "doc_id",
        "spans",
        "n_live",
        "n_examples",
    ) == [
        (1, "assign:0:16,live:7:16", 1, 0),
        (3, "assign:0:16", 0, 1),
        (13, "live:2:28", 1, 0),
    ]


def test_job_handles_sample_data_and_empty_input(spark, sample_dir):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    assert collect_sorted(
        queries.secret_spans(spark, sample_dir), *SUMMARY_COLUMNS
    ) == sort_rows(map(summary_of, docs_pdf.doc_id, docs_pdf.text))
    assert summarise_secrets(table(spark, [])).isEmpty()
