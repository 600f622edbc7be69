"""Synthetic traffic that covers many edge cases, including intentionally malformed lines."""

import random
from datetime import datetime, timedelta

from tests.support import line, make_message, record

# Timestamps cluster around midnight, a leap day and both New York DST transitions.
ANCHOR_TIMES = [
    datetime(2024, 2, 24, 23, 59, 30),
    datetime(2024, 2, 29, 12, 0, 0),
    datetime(2024, 3, 2, 23, 45, 0),
    datetime(2024, 3, 10, 1, 59, 45),
    datetime(2024, 3, 10, 2, 30, 0),
    datetime(2024, 3, 26, 23, 59, 59),
    datetime(2024, 11, 3, 1, 30, 0),
]
INTERVAL_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    59,
    60,
    299,
    300,
    600,
    601,
    1799,
    1800,
    1801,
    3600,
]
HOSTS = [
    "",
    "192.0.2.1",
    "192.0.2.10",
    "A.example",
    "a.example",
    "\u00e9.example",
    "localhost",
]
STATUSES = [200] * 6 + [404] * 3 + [204, 299, 304, 500, 599, 600, 99, 100, None]
SIZES = [0, 0, 1, 7, 7, 5120, 2**31, 2**53 + 1, None]
ENDPOINTS = [
    *[
        "",
        "/",
        "//",
        "*",
        "/a",
        "/A",
        "/aa",
        "/aaa",
        "/ab",
        "/a/",
        "/a/../b/",
        "a/1",
        "/.hidden",
    ],
    *["/\u00e9", "/e\u0301", "/\uffee", "/\U0001f600", "/\U0001f600x", "/%41"],
    *['/q"uo,te\\', "/..", "7"],
    *[
        "/1/22/",
        "/1//2.tar.gz",
        "/x.1/3",
        "/\u0663/",
        "/a#b?c=1",
        "?",
        "/s?",
        "/s?&&",
        "/s?=",
        "#",
    ],
    *[
        "/s?q=1&q=2&q=1",
        "/s?q=a=b&Q&p=",
        "/s?p=/x/y.z#f&g=1",
        "/s?a?b=1",
        "/long/" + "x/" * 150,
    ],
]
INVALID_TIMES = [
    *[
        "",
        "2024-02-30 10:00:00",
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01",
    ],
    *[
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-03-01\t10:00:00",
        "2024-3-1 1:2:3",
    ],
    *[" 2024-03-01 10:00:00", "2024-03-01 10:00:00\n", "2024-03-01 10:00:0Z"],
    *["2024-03-01 10:00:00.5", "0000-00-00 00:00:00", "\uff12024-03-01 10:00:00"],
]
COMMON_LOG_TIMES = [
    *[
        "10/Mar/2024:02:30:00 +0000",
        "01/Mar/2024:00:10:00 +0530",
        "31/Dec/2023:23:59:59 -1800",
    ],
    *[
        "01/Mar/2024:00:10:00 -0030",
        "01/Mar/2024:00:10:00 +1801",
        "01/Mar/2024:00:10:00 +0160",
    ],
    *[
        "30/Feb/2024:10:00:00 +0000",
        "01/Foo/2024:10:00:00 +0000",
        "01/Mar/2024:24:00:00 +0000",
    ],
]
NOISE_FRAGMENTS = [
    " ",
    "  ",
    "\t",
    "\v",
    "\r",
    "\u00a0",
    "\u2028",
    '"',
    "[",
    ".",
    " 123 ",
    " || ",
    "||",
]


def _generate_times(rng, count):
    time = rng.choice(ANCHOR_TIMES)
    for _ in range(count):
        time += timedelta(seconds=rng.choice(INTERVAL_SECONDS))
        yield time


def lines(count=1500):
    """Generate log lines, about half of them truncated, padded, spliced or in another format."""
    rng = random.Random(1)
    log_lines = ["", " ", "\u3000\t", "Bye....", "x ||", "|| x"]
    log_lines += [line(datetime(1969, 12, 31, 23, 59, 58))]
    log_lines += [line(size=size) for size in (2**63, "007", "5\r", "5\u2028")]
    log_lines += [line(time.replace("\n", "")) for time in INVALID_TIMES]
    for suffix in ("", ' "-" "Agent/1.0 (x)"', ' "" ""', ' "one"'):
        log_lines += [
            line(time, size=rng.choice(["-", 5, 2**70])) + suffix
            for time in COMMON_LOG_TIMES
        ]
    while len(log_lines) < count:
        host = rng.choice(HOSTS)
        for time in _generate_times(rng, 20):
            status, size = rng.choice(STATUSES) or "-", rng.choice(SIZES) or "-"
            log_lines.append(
                corrupt_text(rng, line(time, rng.choice(ENDPOINTS), status, host, size))
            )
    return log_lines


def corrupt_text(rng, text):
    while rng.random() < 0.5:
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        noise = rng.choice(NOISE_FRAGMENTS + [""] * 4)
        text = (
            text[:position]
            + noise
            + text[position + rng.choice([0, 0, 0, 1, 9, 200]) :]
        )
    return text


def make_line_rows(log_lines):
    """Build shuffled rows for three files: exactly 1000 lines, over 1000, and one blank line."""
    lines_by_file = {-1: log_lines[:1000], 2**40: log_lines[200:], 3: [""]}
    rows = [
        (file_id, 2**33 + i * 300_000, text)
        for file_id, file_lines in lines_by_file.items()
        for i, text in enumerate(file_lines)
    ]
    random.Random(2).shuffle(rows)
    return rows


def messages(log_lines):
    """Pack lines into messages on two topics.

    Includes end markers, redeliveries, null and empty values, and offset gaps.
    """
    rng = random.Random(3)
    key_values = [
        (None, " || ".join(log_lines[start : start + 9]))
        for start in range(0, len(log_lines), 9)
    ]
    key_values += rng.choices(key_values, k=30)
    key_values += [(b"Stop", "Bye....")] * 3 + [
        (b"Stop", line()),
        (b"stop", "x"),
        (b"Stop", None),
    ]
    key_values += [(None, None), (None, ""), (None, " || ")]
    rng.shuffle(key_values)
    rows = [make_message(None, partition=9)]
    offset = 2**32 - 5
    for key, value in key_values:
        offset += rng.choice([1, 1, 1, 2, 2**18])
        sent_at = next(_generate_times(rng, 1)) + timedelta(microseconds=999_999)
        rows.append(
            make_message(
                value, offset, key, rng.choice([0, 0, 1]), rng.choice("aab"), sent_at
            )
        )
    return rows


def records():
    """Generate records for a gateway (a third of the rows), scanners, crawlers and odd clients."""
    rng = random.Random(4)
    rows = [record(log_time=text, status=404) for text in INVALID_TIMES]
    rows += [
        record(ANCHOR_TIMES[1], day_of_week=label, status=404)
        for label in ("", "sun", "Sunday")
    ]
    rows += [record(log_time="", host="undated.example")]
    for visit in range(60):
        host = "gateway.example" if visit % 2 else rng.choice(HOSTS)
        for time in _generate_times(rng, rng.choice([1, 5, 60])):
            field_values = [
                rng.choice(values) for values in (ENDPOINTS, STATUSES, [host], SIZES)
            ]
            method = rng.choice(["GET", "GET", "get", "POST", ""])
            rows += [record(time, *field_values, http_method=method)] * rng.choice(
                [1, 1, 1, 3]
            )
    for i in range(12):
        first_probe = i // 2 * rng.choice([1, 5])
        for probe_offset, time in enumerate(
            _generate_times(rng, rng.choice([10, 20, 20, 25]))
        ):
            rows.append(
                record(
                    time,
                    f"/probe{first_probe + probe_offset}",
                    404,
                    f"scanner{i}.example",
                )
            )
    for second in range(0, 600, 4):
        time = ANCHOR_TIMES[0] + timedelta(seconds=second // 8)
        rows.append(
            record(
                time, "/burst", 503, rng.choice(["", "burst.example", "burst.example"])
            )
        )
    rows += [
        record(ANCHOR_TIMES[1], "/gone", 304),
        record(ANCHOR_TIMES[1], "/gone", 404),
    ]
    rows += [
        record(ANCHOR_TIMES[2], "/gone", 404, host)
        for host in ("", "a.example", "a.example")
    ]
    rows += [
        record(ANCHOR_TIMES[2], path, 404)
        for path in ("/b", "/aaaa", "a", "/\U0001f601", "/ba?x")
    ]
    rows += [record(datetime(2024, 5, 5), "/free", size=None)]
    for i in range(14):
        time = ANCHOR_TIMES[3] + timedelta(seconds=300 * i + rng.choice([0, 0, 29]))
        rows += [record(time, "/health", host="poller.example")] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def host_labels():
    bot_labels = [(f"scanner{i}.example", True) for i in range(8)]
    human_labels = [
        (host, False) for host in ("A.example", "\u00e9.example", "localhost")
    ]
    human_labels += [("\u00e9.example", None)]
    invalid_labels = [
        ("a.example", True),
        ("a.example", False),
        ("192.0.2.1", None),
        ("absent", True),
    ]
    return bot_labels + human_labels + invalid_labels
