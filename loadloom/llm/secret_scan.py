"""Secret scanning that uses distinct owner counts to distinguish copied examples from live credentials."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loadloom.llm.rows import join_groups, text_or_empty
from loadloom.llm.tables import materialize_with_row_ids, materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose candidates are the leftmost non-overlapping matches of ``pattern``.

    The secret is capture group ``group``, which must end the match and have at least ``min_length`` characters.
    ``clues`` is an optional substring prefilter: every match must contain one, so texts with none are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ()


# Rules whose matches are always reported, in tie-breaking order.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        clues=(":", "="),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Long tokens with digits and mixed-case letters. Ownership counts determine whether they are worth reporting.
OPAQUE_RULE = SecretRule(
    "opaque",
    r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
)

# Common placeholders used instead of real secrets.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxx|123456"
)


@dataclass(frozen=True)
class ReuseThresholds:
    """Minimum counts for a copied example: ``owners`` owners, or two owners and ``repositories`` repositories."""

    owners: int = 3
    repositories: int = 20


def _extract_matches(text: Column, rule: SecretRule) -> Column:
    """Extract each match of ``rule`` with its distance from the previous match. Secrets are kept only as digests."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        has_enough_distinct_chars = size(array_distinct(split(secret, ""))) >= 6
        has_digits_and_letters = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
        return struct(
            lit(rule.kind).alias("kind"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            length(secret).alias("secret_length"),
            (length(secret) >= rule.min_length).alias("long_enough"),
            (
                has_enough_distinct_chars
                & has_digits_and_letters
                & ~secret.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
            sha2(secret, 256).alias("secret_sha256"),
        )

    passes_prefilter = lit(not rule.clues)
    for substring in rule.clues:
        passes_prefilter = passes_prefilter | text.contains(substring)
    matches = zip_with(
        regexp_extract_all(text, lit(rule.pattern), 0),
        split(text, rule.pattern),
        build_match_struct,
    )
    # Drop the extra entry that split produces for the text after the last match.
    matches = F.filter(matches, lambda match: match["length"].isNotNull())
    return when(passes_prefilter & text.rlike(rule.pattern), matches).otherwise(array())


def _scan(docs: DataFrame, repository_col: str, owner_col: str) -> DataFrame:
    """Scan the texts in a single pass and materialize one narrow row per document with its matches."""
    matches = concat(
        *(
            _extract_matches(text_or_empty(), rule)
            for rule in (*BASE_RULES, OPAQUE_RULE)
        )
    ).alias("matches")
    return materialize_with_row_ids(
        docs.select(
            "doc_id",
            col(repository_col).alias("repository"),
            col(owner_col).alias("owner"),
            matches,
        )
    )


def _classify_candidates(scanned: DataFrame, spread: ReuseThresholds) -> DataFrame:
    cumulative_window = (
        Window.partitionBy("serial", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = materialize(
        scanned.select("serial", "doc_id", "repository", "owner", posexplode("matches"))
        .select("*", "col.*")
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .filter("long_enough")
        .withColumns(
            {
                "start": col("end") - col("length"),
                "secret_start": col("end") - col("secret_length"),
            }
        )
        .drop("col", "pos", "gap", "length", "secret_length", "long_enough")
    )
    # Each step uses partial aggregation before the shuffle, so very common values do not cause skew.
    repository_counts = candidates.groupBy(
        "secret_sha256", "owner", "repository"
    ).count()
    ownership_stats = repository_counts.groupBy("secret_sha256").agg(
        F.sum("count").alias("group_size"),
        count("*").alias("n_repositories"),
        count_distinct(struct("owner")).alias("n_owners"),
    )
    n_owners = col("n_owners")
    verdict = (
        when(
            (n_owners >= spread.owners)
            | (n_owners > 1) & (col("n_repositories") >= spread.repositories),
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    return join_groups(candidates, ownership_stats, ["secret_sha256"]).withColumn(
        "verdict", verdict
    )


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    spread: ReuseThresholds = ReuseThresholds(),
) -> DataFrame:
    """Return one row per candidate credential in the full ``text`` of ``docs``, classified by reuse across owners.

    ``repository_col`` and ``owner_col`` identify each document's repository and owner. The ``verdict`` is
    ``example`` for a widely copied value and ``placeholder`` for one that does not look random. Other values are
    ``live`` if they have a single owner, and ``shared`` otherwise. ``start``, ``secret_start`` and ``end`` are code
    point offsets, with ``end`` exclusive. Secrets are never stored or returned in plaintext.

    Null texts, empty texts and empty tables produce no rows. Null counts as one owner or repository. Duplicate rows
    are each reported but do not increase owner or repository counts. Matches of different kinds may overlap.
    Other columns are ignored, regardless of their names.
    """
    return _classify_candidates(_scan(docs, repository_col, owner_col), spread).select(
        "doc_id",
        "kind",
        "start",
        "secret_start",
        "end",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )


def summarise_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    spread: ReuseThresholds = ReuseThresholds(),
) -> DataFrame:
    """Aggregate ``find_secrets`` results per input row, including rows with no findings, nulls and duplicates.

    ``spans`` lists ``kind:start:end`` entries sorted by start, then by ``BASE_RULES`` order. It includes every
    base rule match, plus a ``live`` span for the secret of each candidate with that verdict. ``base_sha256`` hashes
    only the base rule spans. ``n_KIND`` counts each kind, and ``n_examples`` counts the copied examples.
    """
    scanned = _scan(docs, repository_col, owner_col)
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans, live_spans, example_spans = (
        coalesce(name, array()) for name in ("base", "live", "examples")
    )

    def collect_spans(condition: Column, kind: Column, start_col: str) -> Column:
        rank = array_position(lit([*base_kinds, "live"]), kind).alias("rank")
        return collect_set(
            when(
                condition,
                struct(col(start_col).alias("start"), rank, "end", kind.alias("kind")),
            )
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            sort_array(spans),
            lambda span: concat_ws(":", span.kind, span.start, span.end),
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(
                F.filter(concat(base_spans, live_spans), lambda span: span.kind == kind)
            )
            .cast("long")
            .alias(f"n_{kind}")
        )

    classified = _classify_candidates(scanned, spread)
    spans_by_doc = classified.groupBy("serial").agg(
        collect_spans(col("kind").isin(base_kinds), col("kind"), "start").alias("base"),
        collect_spans(col("verdict") == "live", lit("live"), "secret_start").alias(
            "live"
        ),
        collect_spans(
            col("verdict") == "example", lit("example"), "secret_start"
        ).alias("examples"),
    )
    return scanned.join(spans_by_doc, "serial", "left").select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
        count_spans("live"),
        size(example_spans).cast("long").alias("n_examples"),
    )
