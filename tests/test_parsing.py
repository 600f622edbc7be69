"""Tests for parsing log lines into records. The malformed lines are synthetic."""

import random
import re
import sys
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logweir import session
from logweir.functions import clock, fields
from logweir.operators import parsing
from logweir.plans.quality import common_log
from logweir.schemas import RECORDS_SCHEMA, RECORD_COLUMNS
from tests import awkward
from tests.support import line, record, rows

TIME = datetime(2024, 1, 7, 10, 15)
BASE_LINE = line(TIME)
EMPTY_REQUEST_FIELDS = {"http_method": "", "endpoint": "", "protocol": ""}
TIME_ONLY_FIELDS = {"host": "", **EMPTY_REQUEST_FIELDS, "status": None, "size": None}

CASES = [
    (BASE_LINE, {}),
    (line(TIME, host="www.example.org"), {"host": "www.example.org"}),
    *[
        (line(TIME, host=host), {"host": ""})
        for host in ("localhost", "::1", "a.b", ".ab")
    ],
    (BASE_LINE.replace(" HTTP/1.1", ""), {"protocol": ""}),
    (line(TIME, "/a b"), EMPTY_REQUEST_FIELDS),
    (BASE_LINE.replace("GET /a HTTP/1.1", "-"), EMPTY_REQUEST_FIELDS),
    (line(TIME, '/A?x="1%202"'), {"endpoint": '/A?x="1%202"'}),
    (BASE_LINE.replace("- - ", "- 123 "), {"status": 123}),
    (line(TIME, status="OK"), {"status": None}),
    (BASE_LINE.removesuffix(" 10"), {"status": None, "size": 200}),
    (line(TIME, size="-"), {"size": None}),
    (line(TIME, size=2**63 - 1), {"size": 2**63 - 1}),
    (line(TIME, size=2**63), {"size": None}),
    (BASE_LINE + ' "-" "curl/8.0"', {"size": None}),
    (BASE_LINE + "\r", {}),
    (f"[{TIME}]", TIME_ONLY_FIELDS),
    (
        line("2024-02-29 00:00:00"),
        {"log_time": "2024-02-29 00:00:00", "day_of_week": "Thu"},
    ),
    (line("2024-03-10 02:30:00"), {"log_time": "2024-03-10 02:30:00"}),
    *[
        (line(text), {"log_time": text, "day_of_week": None})
        for text in (
            "2024-02-30 10:15:00",
            "2024-01-07 24:00:00",
            "2024-01-07\t10:15:00",
        )
    ],
    *[
        (line(text), {"log_time": "", "day_of_week": None})
        for text in ("07/Jan/2024:10:15:00 +0000", "2024-01-07T10:15:00")
    ],
    *[
        (text, {**TIME_ONLY_FIELDS, "log_time": "", "day_of_week": None})
        for text in ("", "Bye....")
    ],
]


def make_numbered_lines_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no int, line string")


def parse(spark, texts):
    parsed_df = parsing.parse_fields(make_numbered_lines_df(spark, texts)).select(
        "line_no", *RECORD_COLUMNS
    )
    return [row[1:] for row in rows(parsed_df)]


def search_each_field(text):
    """Extract the seven log fields using unoptimized reference regexes."""

    def extract_group(pattern, group_index=1):
        match = re.search(pattern, text, re.ASCII)
        return match[group_index] if match else ""

    def extract_int(pattern):
        digits = extract_group(pattern)
        return int(digits) if digits and int(digits) < 2**63 else None

    return (
        extract_group(r"^(\S+\.\S{2,})\s"),
        extract_group(r"\[(\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d)\]"),
        *[
            extract_group(r'"(\S+)\s(\S+)\s*(\S*)"', group_index)
            for group_index in (1, 2, 3)
        ],
        extract_int(r"\s(\d{3})\s"),
        extract_int(r"\s(\d+)(?:\r\n|[\n\r\x85\u2028\u2029])?\Z"),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_field_parsing_rules(spark, ansi):
    with session.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse(spark, [text for text, _ in CASES])
    assert parsed == [record(TIME, **overrides) for _, overrides in CASES]


def test_optimized_parser_matches_reference_regexes_on_fuzzed_lines(spark):
    rng = random.Random(0)
    texts = awkward.lines(10_000) + [
        awkward.corrupt_text(rng, BASE_LINE) for _ in range(10_000)
    ]
    texts += [
        "".join(rng.choices('a1..""  \t', k=rng.randint(1, 16))) for _ in range(20_000)
    ]
    assert [row[:-1] for row in parse(spark, texts)] == list(
        map(search_each_field, texts)
    )


def test_line_truncated_in_long_token_parses_quickly(spark):
    texts = [f'192.0.2.7 - - [{TIME}] "GET /' + "x" * 500_000, "a." * 250_000]
    start_time = time.monotonic()
    assert [row[0] for row in parse(spark, texts)] == ["192.0.2.7", ""]
    assert time.monotonic() - start_time < 30


def test_to_records_drops_lines_without_valid_timestamp(spark):
    records_df = parsing.to_records(
        make_numbered_lines_df(
            spark, [BASE_LINE, BASE_LINE, "", line("2024-02-30 10:15:00")]
        )
    )
    assert records_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in RECORDS_SCHEMA
    ]
    assert rows(records_df) == [record(TIME)] * 2


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    assert set(fields.WHITE_SPACE) == whitespace
    texts = [
        f"{fields.WHITE_SPACE}a \tb{fields.WHITE_SPACE}",
        "\u200ba\x1f",
        fields.WHITE_SPACE,
    ]
    stripped_df = make_numbered_lines_df(spark, texts).select(
        "line_no", fields.strip(F.col("line"))
    )
    assert [text for _, text in rows(stripped_df)] == ["a \tb", "\u200ba\x1f", ""]


def strict_time(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_parse_timestamp_accepts_only_exact_format(spark):
    rng = random.Random(1)
    texts = [*awkward.INVALID_TIMES, "2024-03-01 1:2:3+01", "2024-03-01 10:15:+1"]
    for _ in range(20_000):
        characters = list("2024-02-29 13:45:59")
        for position in rng.sample(range(len(characters)), rng.randint(1, 3)):
            characters[position] = rng.choice([*"1234569-+:. \tTZ\u0663", "", "11"])
        texts.append("".join(characters))
    actual = rows(
        make_numbered_lines_df(spark, texts).select(
            "line_no", clock.parse_timestamp(F.col("line"))
        )
    )
    assert [timestamp for _, timestamp in actual] == list(map(strict_time, texts))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_epoch_seconds_round_trip_in_any_session_time_zone(spark, zone):
    texts = ["0001-01-01 00:00:00", "1969-12-31 23:59:59", "2024-03-10 02:30:00"]
    seconds = clock.to_epoch_seconds(clock.parse_timestamp(F.col("line")))
    with session.settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = rows(
            make_numbered_lines_df(spark, texts).select(
                clock.from_epoch_seconds(seconds).cast("string"), seconds
            )
        )
    epoch = datetime(1970, 1, 1)
    expected_seconds = [
        (datetime.fromisoformat(text) - epoch).total_seconds() for text in texts
    ]
    assert actual == list(zip(texts, expected_seconds))


def test_common_log_timestamps_are_converted_to_utc(spark):
    texts = [
        line("07/Jan/2024:00:10:00 +0530") + ' "-" "Agent/1.0"',
        line("07/Jan/2024:23:59:59 -0001", size="-"),
        line("07/Jan/2024:00:10:00 +1801"),
        BASE_LINE,
    ]
    assert rows(common_log.parse_common_log(make_numbered_lines_df(spark, texts))) == [
        (0, *record(datetime(2024, 1, 6, 18, 40)), "-", "Agent/1.0"),
        (1, *record(datetime(2024, 1, 8, 0, 0, 59), size=None), None, None),
    ]
