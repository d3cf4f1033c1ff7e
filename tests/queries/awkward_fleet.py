"""A small synthetic fleet dataset covering as many edge cases as possible.

Timestamps fall on a coarse grid around a daylight saving transition, so ties and exact boundaries
(two minutes, an hour, a day) are common. Some are offset by one microsecond. The data is skewed:
one machine and one cause account for over a third of the rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import count, product

from tests.support import START, at

LOG_TYPES = [
    ("drive", "motion"),
    ("rf-drive", "rf"),
    ("treatment", "delivery"),
    ("a+b", "odd"),
]

MACHINES = [
    (1, "one.invalid", "/logs", ["drive", None, "a+b", "drive"], "north", "M1"),
    (2, "two.invalid", "/logs/", [], "north", "M1"),
    (3, "three.invalid", "", [None], "north", None),
    (-4, "four.invalid", "/l", ["treat.ent"], None, "(all)"),
    (6, "six.invalid", "/l", None, "(unknown)", "M2"),
]

_MACHINE_IDS = [1, 1, 1, 2, 3, -4, 5]
_CODES = ["HOT", "HOT", "HOT", "hot", "7", "007", "_X"]
_FILE_CAUSES = [*_CODES, "", 'Pump, "a+b" 5%', "20%25 =#:", " Kühl ", "\\N", "%%41"]
_CAUSES = [
    *_FILE_CAUSES,
    *["HOT"] * 5,
    "a.b/../c",
    "two\nlines",
    "\N{FULLWIDTH WON SIGN}",
    "🔧",
]
_LOG_NAMES = [
    *["treatment.log", "rf-drive.log"] * 2,
    "drive a+b 50%.log",
    "log",
    ".log",
    "_drive:[1].log",
    "Treatment.log",
    "treatment.txt",
    "drive.LOG",
    "drive.log.1",
]
_MESSAGES = [
    *["ERROR ({}) jammed at step 52", "WARN ({}) close to its limit"] * 3,
    *["INFO treatment resumed", "INFO presumed idle"],
    "Error (not one) ({}) then (SECOND) RESUME",
    "error: jammed at step 7",
    "INFO errors=0 ()",
    "WARN\t({}) tab",
    "WARN ({}) error ahead",
    "INFO reſume 点検 ٣ \N{LINE SEPARATOR} \x85 🔧  ",
    " ",
    "",
]
_MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\t",
    "\tat bus.read(Error) (IO_FAIL)",
    "02-30-24 01:00:00 ERROR (HOT) no such day",
    "03-10-24 24:00:00 ERROR (HOT) resume",
    "03-10-24 01:00:60 ERROR (HOT)",
    "003-10-24 01:00:00 ERROR (HOT)",
    "03-10-2024 01:00:00 ERROR (HOT)",
    "03-10-24 01:00:00.5 resumed",
    "03-10-24 01:00:00\tERROR (HOT)",
    " 03-10-24 01:00:00 ERROR (HOT)",
    "٠٣-10-24 01:00:00 ERROR (HOT)",
    "03-10-24 02:30:00",
    "03-10-24 02:30:00\x85",
]
_MALFORMED_ROWS = [
    "",
    "  ",
    "\t",
    "2024-03-10 02:30:00",
    "2024-02-30 00:00:00,5",
    "2024-03-10 24:00:00,5",
    "2024-03-10 02:30-00,5",
    "2024-03-10 02:30:00,NaN",
    "2024-03-10 02:30:00,1e3",
    "2024-03-10 02:30:00, 5",
    "2024-03-10 02:30:00,5.",
    '"2024-03-10 02:30:00",5',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    log_copies = list(_generate_log_copies(rng))
    return {
        "machines": MACHINES,
        "log_types": LOG_TYPES,
        "log_copies": log_copies,
        "remote_files": _add_duplicates(rng, _generate_listings(rng, log_copies)),
        "log_lines": _add_duplicates(rng, _generate_log_lines(rng)),
        "error_events": _add_duplicates(rng, _generate_error_events(rng)),
        "resume_events": _add_duplicates(rng, _generate_resume_events(rng)),
        "history_files": list(_generate_history_files(rng)),
        "downtime_history": list(_generate_downtime_history(rng)),
    }


def _random_timestamp(rng: random.Random, whole_seconds: bool = False) -> datetime:
    minutes = rng.choice([0, 720, 1440, 2880, 14_400, 28_800]) + 30 * rng.randrange(
        -1, 6
    )
    jitter = timedelta(
        microseconds=0 if whole_seconds else rng.choice([0, 0, 0, 1, -1])
    )
    return at(minutes + rng.choice([0, 0, 5])) + jitter


def _random_arrival_time(rng: random.Random, event_ts: datetime | None) -> datetime:
    delay = rng.choice([0, 0, 0, 1, 30, 60, 60, 60.000001, -300, 20_000])
    return (event_ts or START) + timedelta(minutes=delay)


def _maybe_null[T](rng: random.Random, value: T) -> T | None:
    return None if rng.random() < 0.06 else value


def _add_duplicates(rng: random.Random, rows: Iterator[tuple]) -> list[tuple]:
    duplicated = [row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 3]))]
    return rng.sample(duplicated, len(duplicated))


def _random_log_line(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_MALFORMED_LINES)
    ts = _random_timestamp(rng, whole_seconds=True)
    unpadded = f"{ts.month}-{ts.day}-{ts:%y} {ts.hour}:{ts.minute}:{ts.second}"
    formatted_ts = rng.choice([f"{ts:%m-%d-%y %H:%M:%S}", unpadded])
    return f"{formatted_ts} {rng.choice(_MESSAGES).format(rng.choice(_CODES))}"


def _make_file_text(rng: random.Random, lines: list[str]) -> str:
    newline = rng.choice(["\n", "\r\n", "\r"])
    return (
        rng.choice(["", "", "\N{BOM}"])
        + newline.join(lines)
        + rng.choice(["", newline, newline * 2])
    )


def _generate_log_lines(rng: random.Random) -> Iterator[tuple]:
    for seq in range(-20, 700):
        yield seq, rng.choice(_MACHINE_IDS), rng.choice(_LOG_NAMES), _random_log_line(
            rng
        ), at(30_500)


def _generate_log_copies(rng: random.Random) -> Iterator[tuple]:
    ids = iter(rng.sample(range(1000), 1000))
    for machine_id, file_name in product(
        sorted(set(_MACHINE_IDS)), sorted(set(_LOG_NAMES))
    ):
        text = ""
        for _ in range(rng.choice([1, 3, 12])):
            if not text or rng.random() < 0.3:
                text = _make_file_text(
                    rng, [_random_log_line(rng) or "" for _ in range(12)]
                )
            content = rng.choice(
                [text, text, text, text[: rng.randrange(len(text))], "", "\n", None]
            )
            yield next(ids), machine_id, file_name, at(
                rng.choice([150, 151, 1439, 1440, 3000])
            ), content


def _generate_listings(rng: random.Random, log_copies: list[tuple]) -> Iterator[tuple]:
    sizes = {row[1:4]: len((row[4] or "").encode()) for row in log_copies}
    for file_name in [
        "trace.",
        ".lock",
        ".event.",
        "event.csv",
        "a.b.event.logs",
        "lost-drive.log",
    ]:
        sizes[1, file_name, at(3000)] = 5 << 30
    for (machine_id, file_name, polled_at), size in sizes.items():
        listed_size = _maybe_null(rng, size + rng.choice([0, 0, 1, -1]))
        yield machine_id, polled_at, file_name, listed_size, _maybe_null(rng, polled_at)


def _generate_error_events(rng: random.Random) -> Iterator[tuple]:
    events = [
        (rng.choice(_MACHINE_IDS), _maybe_null(rng, _random_timestamp(rng)))
        for _ in range(600)
    ]
    for seq, (machine_id, event_ts) in enumerate(events):
        cause = _maybe_null(rng, rng.choice(_CAUSES))
        yield seq, machine_id, cause, event_ts, rng.choice(
            _LOG_NAMES
        ), _random_arrival_time(rng, event_ts)
    # Error bursts with gaps of exactly two minutes or one microsecond more, arriving out of order.
    for seq, (machine_id, step) in enumerate(product([2, 3], range(12)), start=1000):
        event_ts = at(5000 + 2 * step) + timedelta(microseconds=step * (machine_id - 2))
        yield seq, machine_id, "HOT", event_ts, "drive.log", event_ts + timedelta(
            minutes=rng.choice([0, 60])
        )
    # A single error cascade with more distinct causes than fit in one block.
    for seq in range(2000, 2070):
        yield seq, 5, f"CASCADE_{seq}", at(7000), "drive.log", at(7000)


def _generate_resume_events(rng: random.Random) -> Iterator[tuple]:
    for _ in range(160):
        event_ts = _maybe_null(rng, _random_timestamp(rng))
        yield rng.choice([1, 1, 1, 2, 3, 5, 8]), event_ts, _random_arrival_time(
            rng, event_ts
        )


def _generate_history_files(rng: random.Random) -> Iterator[tuple]:
    suffixes = [".event.csv", ".2.event.gz", ".event.csv.bak"]
    file_specs = product([1, 1, -4], sorted(set(_FILE_CAUSES)), suffixes)
    layouts = [*["{0},{1}"] * 4, "{1},{0}", "note,{0},{1},{0},x", "{0}, {1}", "{0}"]
    for file_id, (machine_id, cause, suffix) in zip(count(500, -1), file_specs):
        layout = rng.choice(layouts)
        lines = [*rng.choice([[], [" "]]), layout.format("Date", "downtime")]
        for _ in range(rng.choice([0, 5, 6, 9, 60 if cause == "HOT" else 7])):
            date = f"{_random_timestamp(rng):{rng.choice(['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H-%M-%S'])}}"
            row = layout.format(date, rng.choice(["0.1", "-3", "007", "173", "20.25"]))
            lines.append(rng.choice(_MALFORMED_ROWS) if rng.random() < 0.15 else row)
        content = rng.choice([_make_file_text(rng, lines)] * 8 + [None, "", " \r\n"])
        yield file_id, machine_id, cause + suffix, content


def _generate_downtime_history(rng: random.Random) -> Iterator[tuple]:
    seqs = iter(rng.sample(range(2000), 2000))
    edge_case_values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -1.0,
        2.5e-7,
        4000.0,
    ]
    for _ in range(700):
        value = (
            rng.choice(edge_case_values)
            if rng.random() < 0.15
            else rng.lognormvariate(3, 1)
        )
        event_ts = _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 31, 100]))
        machine_id = rng.choice(_MACHINE_IDS)
        cause = rng.choice(_CAUSES)
        yield next(seqs), machine_id, cause, _maybe_null(rng, event_ts), value
    edge_case_series = {
        "five": [1.0, 2.0, 3.0, 4.0, 1.5e7],
        "six": [1.0, 2.0, 3.0, 4.0, 5.0, 9.0],
        "constant": [0.1] * 30,
        "constant mean": [0.1, 0.7, 1000.3, 0.2, 1 / 3] * 6,
        "exact line": [float(step) for step in range(30)],
    }
    for cause, values in edge_case_series.items():
        for step, value in enumerate(values):
            yield next(seqs), 1, cause, at(60 * step), value
