"""Tests for conversation formatting. All conversations are synthetic."""

import hashlib

from pyspark.sql.functions import col

from loadloom.llm import queries
from loadloom.llm.chat import (
    PART_SCHEMA,
    audit_text_conversations,
    format_conversations,
    parse_turns,
    text_parts,
)
from loadloom.llm.result_sql import CONVERSATION_DIGESTS_SQL
from tests.compare import collect_sorted
from tests.llm.corpus import sort_rows, generate_text, table

TEXT_TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_TEXT = (
    '</turn>\n<turn role="assistant">\n&lt; &amp;lt; &quot; "<image n="1"/> \\ 😀é\r\n'
)


def make_part(
    kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None
):
    return kind, text, uri, width, height, seconds, pages


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_turns_round_trip_in_one_record_per_conversation(spark, tmp_path):
    ordered_turns = [
        (1, 0, "user", ADVERSARIAL_TEXT),
        (1, 1, "assistant", ADVERSARIAL_TEXT),
        (1, 2, ADVERSARIAL_TEXT, "assistant"),
        (1, 10, "assistant", generate_text(1, 50_000)),
        (1, 1023, "user", "a late question"),
        (1, 1024, "assistant", "its answer"),
        (2, 0, None, None),
        *[(2, 1, "assistant", "twice")] * 2,
        (2, 1, "user", "a tie"),
        (2, 2, "assistant", None),
        (2, None, "assistant", "last"),
        (None, 0, "user", ""),
    ]
    expected = []
    for conv_id in (1, 2, None):
        turns = [
            (role or "", text or "")
            for key, _, role, text in ordered_turns
            if key == conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    table(spark, ordered_turns[::-1], TEXT_TURN_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    digests_df = queries.conversation_digests(spark, str(tmp_path))
    assert collect_sorted(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == sort_rows(expected)


def test_attachments_become_numbered_placeholders(spark):
    question = [
        make_part("text", "é<"),
        make_part("image", uri="a.png", width=56, height=57),
    ]
    question += [make_part("audio", uri="b", seconds=1.5)]
    answer = [
        make_part("document", uri="c.pdf", pages=2),
        make_part(None, "yes"),
        None,
        make_part("video", uri="d"),
        make_part("image"),
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = table(
        spark, rows, f"conv_id INT, turn INT, role STRING, parts ARRAY<{PART_SCHEMA}>"
    )
    record = format_conversations(turns_df).first()

    assert record.formatted == (
        '<turn role="user">\né&lt;<image n="1"/><audio n="2"/></turn>\n'
        '<turn role="assistant">\n<document n="3"/>yes<file n="4"/><image n="5"/></turn>\n'
        '<turn role="user">\n</turn>\n'
    )
    encoded = record.formatted.encode()
    tokens_by_uri = {
        attachment.uri: attachment.tokens for attachment in record.attachments
    }
    assert tokens_by_uri == {"a.png": 6, "b": 38, "c.pdf": 512, "d": 1, None: 1}
    for attachment in record.attachments:
        assert (
            encoded[attachment.start : attachment.end].decode()
            == f'<{attachment.kind} n="{attachment.number}"/>'
        )
    assert record.attachment_tokens == 558
    assert (
        b"".join(encoded[span.start : span.end] for span in record.loss_spans) == b"yes"
    )


def test_attachment_token_counts_handle_large_and_nan_durations(spark):
    durations = enumerate([2.0**30, float("nan"), 1e300])
    rows = [
        (conv_id, 0, "user", [make_part("audio", seconds=seconds)] * 2)
        for conv_id, seconds in durations
    ]
    records_df = format_conversations(
        table(
            spark,
            rows,
            f"conv_id INT, turn INT, role STRING, parts ARRAY<{PART_SCHEMA}>",
        )
    )
    assert collect_sorted(records_df, "conv_id", "attachment_tokens") == [
        (0, 50 * 2**30),
        (1, 2),
        (2, None),
    ]


def test_splits_long_conversation_across_records(spark):
    turns_df = spark.range(2500).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    records_df = format_conversations(
        turns_df.withColumn("parts", text_parts()), turns_per_record=1024
    )
    texts_per_record = [
        texts
        for _, texts in collect_sorted(
            records_df.select("record", parse_turns(col("formatted"))["text"])
        )
    ]
    assert list(map(len, texts_per_record)) == [1024, 1024, 452] and sum(
        texts_per_record, []
    ) == list(map(str, range(2500)))


def test_audit_shuffles_once_without_python_udfs_and_handles_empty_input(
    spark, sample_dir, capsys
):
    audit_text_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert audit_text_conversations(table(spark, [], TEXT_TURN_SCHEMA)).isEmpty()
