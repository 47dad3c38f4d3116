import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from loadloom.llm import mixing, queries
from loadloom.llm.mixing import MixtureConfig, mix_sources, plan_mix
from loadloom.llm.rows import document_key
from tests.compare import collect_sorted
from tests.llm.corpus import edge_case_documents, generate_text, table

SOURCES = {"hot": 300, "Z": 2, "é": 40, "😀": 30, "￿": 3, None: 25}
ROWS = [
    (1000 * source_index + key, generate_text(key, 1 + key * 37 % 400), source)
    for source_index, (source, count) in enumerate(SOURCES.items())
    for key in range(count)
] + [*edge_case_documents(), (9999, None, "blank")]


def count_words(text) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            name: (
                3 * size
                if name in capped
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(table(spark, ROWS)).drop("row_key").collect()


def test_targets_match_weights_and_are_met_within_one_document(plan):
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        (doc_id, source, count_words(text)) for doc_id, text, source in ROWS
    )
    source_names = [*sorted({row.source for row in plan} - {None}), None]
    sizes = {
        name: sum(row.size for row in plan if row.source == name)
        for name in source_names
    }
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}
    )
    assert targets["Z"] == 3 * sizes["Z"] and targets["hot"] < 3 * sizes["hot"]
    for name in source_names:
        rows = [row for row in plan if row.source == name]
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in rows
        )
        assert abs(sum(row.copies * row.size for row in rows) - targets[name]) <= max(
            row.size for row in rows
        )
        assert all(
            abs(row.copies - (row.size and targets[name] / sizes[name])) < 1
            for row in rows
        )


def test_job_matches_sequential_systematic_sampling_per_source(spark, tmp_path):
    table(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    ticks_per_copy = 10**12
    seed = lit(MixtureConfig().seed)
    offset = pmod(
        xxhash64(expr("coalesce('0' || source, '1')"), seed), lit(ticks_per_copy)
    )
    hashed_df = table(spark, ROWS).select(
        "doc_id", "text", "source", xxhash64(document_key("source"), seed), offset
    )
    record_counts = Counter(map(tuple, hashed_df.collect()))

    rates = {row.source: row.target / max(row.source_size, 1) for row in actual}
    positions = {}
    expected = Counter()
    for record in sorted(
        record_counts,
        key=lambda record: (record_counts[record] * count_words(record[1]), record[3]),
    ):
        doc_id, text, source, _, start = record
        prev_position = positions.get(source, start)
        positions[source] = prev_position + round(rates[source] * ticks_per_copy) * (
            count_words(text) > 0
        )
        expected[
            doc_id,
            (positions[source] // ticks_per_copy - prev_position // ticks_per_copy)
            * count_words(text),
        ] += record_counts[record]
    assert Counter((row.doc_id, row.taken) for row in actual) == expected


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, plan, without_broadcasts
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = table(session, ROWS[::-1], partitions=2)
    mixed_df = mix_sources(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, count_words(row.text)) for row in mixed_df.collect())
        == expected
    )


def test_steps_ending_one_tick_before_boundary_do_not_cross_it(spark):
    ticks_per_copy = mixing._TICKS_PER_COPY
    # The sum of 20 such steps overflows a 64-bit integer.
    step = 900_000 * ticks_per_copy - 1
    steps_df = spark.range(20).withColumn("step", lit(step).cast(mixing._TICKS_TYPE))
    prefix_sum_df = mixing._with_prefix_sum(steps_df, col("step"), ["id"])
    crossings_df = prefix_sum_df.select(
        "id",
        mixing._count_boundary_crossings(col("sum_before") + 7, col("step")).alias(
            "copies"
        ),
    )
    assert collect_sorted(crossings_df) == [
        (n, (7 + (n + 1) * step) // ticks_per_copy - (7 + n * step) // ticks_per_copy)
        for n in range(20)
    ]


def test_per_source_weights_with_reduced_share(spark):
    docs_df = table(
        spark, [(key, "one two", ("a", None, "unnamed")[key % 3]) for key in range(300)]
    )
    mixed_df = mix_sources(docs_df, MixtureConfig({"a": 1, None: 4}, share=0.5))
    assert collect_sorted(mixed_df.groupBy("source").count()) == [
        (None, 120),
        ("a", 30),
    ]


def test_job_approximately_preserves_total_word_count(spark, sample_dir):
    result_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert (
        result_pdf.doc_id.is_unique
        and (result_pdf.taken <= 3 * result_pdf["size"]).all()
    )
    assert result_pdf.taken.sum() == pytest.approx(result_pdf["size"].sum(), rel=0.05)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert plan_mix(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="needs weights"):
        MixtureConfig(weights=[1, -1])
