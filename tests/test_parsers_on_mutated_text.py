"""Fuzz tests comparing the parsers with strict Python reference parsers on thousands of randomly mutated inputs."""

import json
import random
import re
from datetime import date, datetime

from loadloom.sources import load_csv


def generate_mutations(text: str, alphabet: str, count: int) -> list[str]:
    rng, mutations = random.Random(0), set()
    while len(mutations) < count:
        chars = list(text)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        mutations.add("".join(chars))
    return sorted(mutations)


def parse_strict(text: str, parse):
    try:
        return parse(text) if str(parse(text)) == text else None
    except (ValueError, TypeError):
        return None


def reference_parse_readings(text: str) -> list[tuple]:
    lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
    header, *rows = ([field.strip(" ") for field in line.split(",")] for line in lines)
    if len(header) != 2 or header[0] != "Datetime" or not header[1].endswith("_MW"):
        return []
    readings = []
    for raw_ts, value in (row for row in rows if len(row) == 2):
        ts = parse_strict(
            raw_ts, lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        )
        if ts and value in ("", "NA", "NaN"):
            readings.append((ts, None))
        elif ts and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            readings.append((ts, float(value)))
    return readings


def reference_parse_days(body: str) -> tuple[str | None, list[date]]:
    try:
        document = json.loads(body)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "bad_json", []
    raw_dates = (
        document["daily"].get("time")
        if isinstance(document.get("daily"), dict)
        else None
    )
    if not isinstance(raw_dates, list):
        return "no_daily", []
    return None, [
        day
        for day in (
            parse_strict(raw_date, date.fromisoformat) for raw_date in raw_dates
        )
        if day
    ]


def test_load_csv_parser_matches_reference(spark):
    # The file and its mutations are synthetic test data.
    original = "\ufeffDatetime,A_MW\r\n2016-02-29 23:50:50,-1.5\n2018-10-31 02:00:00, NA \r\n1900-02-28 20:00:00,7\n"
    texts = generate_mutations(original, '0123469 ,.-:\r\n\t"TN\ufeff\u2028', 4000)
    lines_df = load_csv.parse_lines(
        spark.createDataFrame(enumerate(texts), "file_id BIGINT, csv_text STRING")
    )
    expected = [
        (file_id, *reading)
        for file_id, text in enumerate(texts)
        for reading in reference_parse_readings(text)
    ]
    actual = zip(
        *load_csv.filter_valid_readings(lines_df).toArrow().to_pydict().values()
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
