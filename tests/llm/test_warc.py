"""All pages and corrupt archives in this module are synthetic test data."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from loadloom.llm import queries
from loadloom.llm.result_sql import ARCHIVED_PAGES_SQL
from loadloom.llm.warc import read_archives, resolve_revisits, write_archives
from loadloom.sources.folders import Folder
from tests.compare import collect_sorted
from tests.failures import stopped_at
from tests.llm.corpus import sort_rows, generate_text, table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FAKE_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 5

# Pairs of (page, ID of the response it is expected to revisit, if any).
ROWS = [
    ((7, "http://example.org/a", FAKE_RECORD), 3),
    ((3, "http://example.org/ü\r\nWARC-Type: evil", FAKE_RECORD), None),
    ((None, None, FAKE_RECORD), 3),
    *(((key, "u", "é" * 50), None if key == 10 else 10) for key in range(10, 40)),
    *(((key, "u", "x" * 99), None) for key in (41, 42)),
    ((43, "", None), None),
    ((44, "u", ""), None),
    ((45, "u", generate_text(1, 50)), None),
    ((45, "u", generate_text(1, 50)), 45),
    ((46, "u", "long " * 3_400_000), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = table(spark, [page for page, _ in ROWS], PAGE_SCHEMA)
    write_archives(
        pages_df,
        str(path),
        written_at=datetime(2020, 1, 2, tzinfo=UTC),
        archive_bytes=2000,
    )
    return path


def expected_resolved_rows(rows) -> list[tuple]:
    expected = []
    for (page_id, _, html), original_id in rows:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    return sort_rows(expected)


def test_job_resumes_after_failures_before_commit_and_during_renames(spark, tmp_path):
    table(spark, [page for page, _ in ROWS[:-1]], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    original_rename = Folder.rename

    def rename_or_fail(folder, name, new_name):
        if new_name.startswith("part-00001"):
            raise OSError("stopped by the test")
        original_rename(folder, name, new_name)

    with stopped_at("_written"):
        queries.archived_pages(*job_args)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        queries.archived_pages(*job_args)
    renamed_files = set(tmp_path.glob("out/*.warc.gz"))
    with pytest.raises(FileNotFoundError, match="not finished"):
        read_archives(spark, job_args[2])

    assert collect_sorted(queries.archived_pages(*job_args)) == expected_resolved_rows(
        ROWS[:-1]
    )
    assert set() < renamed_files < set(tmp_path.glob("out/*.warc.gz"))
    for existing_dir in (job_args[2], str(tmp_path)):
        with pytest.raises(FileExistsError):
            queries.archived_pages(spark, str(tmp_path), existing_dir)


def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, folder, without_broadcasts
):
    records_df = read_archives(spark, str(folder))
    assert collect_sorted(
        resolve_revisits(records_df).drop("refers_to_record", "url", "record_id")
    ) == expected_resolved_rows(ROWS)
    assert collect_sorted(
        records_df.filter("record_type <> 'warcinfo'"), "page_id", "payload"
    ) == sort_rows(
        (page_id, b"" if original_id else (html or "").encode())
        for (page_id, _, html), original_id in ROWS
    )


def test_files_are_valid_warc_with_one_gzip_member_per_record(folder):
    headers = []
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        assert b"WARC-Type: warcinfo" in gzip.decompress(remaining)[:40]
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if record:
                header, _, block = record.removesuffix(b"\r\n\r\n").partition(
                    b"\r\n\r\n"
                )
                headers.append(
                    dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
                )
                assert header.startswith(b"WARC/1.1\r\n") and int(
                    headers[-1]["Content-Length"]
                ) == len(block)
                assert (
                    headers[-1]["WARC-Block-Digest"]
                    == f"sha256:{hashlib.sha256(block).hexdigest()}"
                )
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert len(headers_by_id) == len(headers) > len(ROWS) + 3
    assert {fields["WARC-Date"] for fields in headers} == {"2020-01-02T00:00:00Z"}
    for fields in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        original = headers_by_id[fields["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            fields["WARC-Payload-Digest"],
        )


def make_external_record(
    record_type: str, record_id: int, digest: str, block: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <id:{record_id}>\r\nWARC-Payload-Digest: sha1:{digest}"
    return f"{header}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_external_revisits_resolve_across_files_or_remain_unresolved(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        make_external_record("revisit", 1, "A")
        + make_external_record("revisit", 2, "B")
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(make_external_record("response", 3, "A", "body"))
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    actual = collect_sorted(
        resolved_df, "record_id", "refers_to_record", "payload_bytes"
    )
    assert actual == [
        ("<id:1>", "<id:3>", 4),
        ("<id:2>", None, None),
        ("<id:3>", None, 4),
    ]


def test_truncated_archive_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("response", 1, "A", "a longer body")[:-9]
    )
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).isEmpty()
