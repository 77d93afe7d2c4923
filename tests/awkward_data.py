"""Small datasets covering edge cases: ties, boundaries, nulls, duplicates and gaps.

All jobs, log lines and stack traces here, including the malformed ones, are synthetic.
"""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sluiceway.monitoring.log_search import CLUSTER_JOB, SERVERLESS_BATCH
from sluiceway.monitoring.metric_answers import SCHEDULER_MESSAGES_METRIC
from tests.support import at

DAY = 86_400
NOW = 3 * DAY
NAN, INFINITY = float("nan"), float("inf")
LOG_TIMESTAMP = "2025-03-05 10:00:00,123"


def write_edge_case_data(folder: Path, like: str) -> str:
    """Write each dataset using the schema of the matching file in the ``like`` folder."""
    for dataset in (
        word_feed,
        number_feed,
        side_pairs,
        body_records,
        typed_records,
        job_listings,
        log_entries,
        container_lines,
        metric_series,
        metric_responses,
    ):
        name = f"{dataset.__name__}.parquet"
        schema = pq.read_schema(f"{like}/{name}")
        rows = [dict(zip(schema.names, row, strict=True)) for row in dataset()]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / name)
    return str(folder)


def _with_ids_and_duplicates(rows: list[tuple]) -> list[tuple]:
    """Prepend an ID to each row and duplicate every third row."""
    rows_with_ids = [(index, *row) for index, row in enumerate(rows, -3)]
    return rows_with_ids + rows_with_ids[::3]


def word_feed():
    words = [
        None,
        "",
        " ",
        "null",
        "{} %s",
        "a\r",
        "a\r\nb\rc\n",
        "-1 -- 1-\t٣ a\xa0b",
        "\u2028",
    ]
    return _with_ids_and_duplicates([(word,) for word in ["\ufeffmarked", *words]])


def number_feed():
    values = [
        1,
        -1,
        2,
        0,
        -2,
        None,
        2**31 - 1,
        -(2**31),
        -1234,
        1001,
        3,
        4,
        5,
        6,
        7,
        2,
        2,
    ]
    times = [0, 59.999999, 60, -DAY, -60 * 365 * DAY - 0.5]
    return _with_ids_and_duplicates(
        [(value, at(times[n % len(times)])) for n, value in enumerate(values)]
    )


def side_pairs():
    suffixes = {1: "\r\nx", 2: None, 0: "", -234: " é ", 234: "wrong sign"}
    routes = {
        1: "a/b=c %41+",
        2: "007",
        3: "",
        4: None,
        5: "Żółw",
        6: "unmatched",
        -1: "..",
        7: "_x",
        0: "__HIVE_DEFAULT_PARTITION__",
    }
    return [
        *(("suffix", *pair) for pair in suffixes.items()),
        *(("route", *pair) for pair in routes.items()),
        ("Suffix", 3, "another map"),
    ]


def body_records():
    deliveries = {
        -1: [("a", b"x"), ("b", b"y"), ("a", b"x")],
        2: [("b", b"y"), ("a", b"x"), ("a", b"x")],
        3: [("b", b"y"), ("b", b"y"), ("a", b"x")],
        4: [(None, b"")],
        5: [("", None)],
        6: [("", b"")],
        7: [(None, None)],
        8: [(None, None)],
        9: [("ab", b"c")],
        10: [("a", b"bc")],
        11: [
            ("A", b"\x7f"),
            ("A", b"\x80"),
            ("A", b"\x80\x00"),
            ("\U0001f600", b""),
            ("\uffff", b""),
        ],
    }
    return [
        (delivery_id, at(DAY - delivery_id % 3), *row)
        for delivery_id, rows in deliveries.items()
        for row in rows
    ]


def typed_records():
    scalars = ("t", -3, 0.1, True, 1, 1, 1, 1, 1, b"\x01")
    spot = {"rack": None, "height": NAN}
    nested = [
        (None, None, None, None, None),
        (
            {"member0": 1},
            [],
            [[], [2, 1], [1]],
            {"site": "", "spot": None},
            [{"sensor": "s"}],
        ),
        (
            {"member1": "7"},
            [None],
            [None],
            {"site": None, "spot": spot},
            [None, {"reading": 1}],
        ),
        (
            {},
            ["a"],
            [[None]],
            {"site": "s", "spot": {"rack": 1, "height": 0.1}},
            [None],
        ),
    ]
    return _with_ids_and_duplicates(
        [(None,) * 15, *((*scalars, *fields) for fields in nested)]
    )


def job_listings():
    no_cache = ["--x", None, "--cacheDisabled=true"]

    def make_listing(
        job,
        cluster,
        label,
        state,
        start,
        listed=None,
        args=None,
        urls=None,
        retry_of=None,
    ):
        listed_at = at(start if listed is None else listed)
        return (
            job,
            listed_at,
            cluster,
            label,
            state,
            at(start),
            at(0),
            args,
            urls,
            retry_of,
        )

    rows = [
        make_listing(
            "a",
            "c1",
            "x",
            "DONE",
            10.5,
            args=no_cache,
            urls=["http://h/application_1_1/"],
        ),
        make_listing("a", "c1", "x", "RUNNING", 1, listed=2 * DAY),
        make_listing(
            "B",
            "c1",
            "x",
            "DONE",
            10.5,
            args=no_cache,
            urls=["application_2_2"],
            retry_of="a",
        ),
        make_listing(
            "c",
            "c2",
            "x",
            "DONE",
            -0.25,
            args=no_cache,
            urls=["none", "application_2_2"],
            retry_of="a",
        ),
        make_listing(
            "d", "c3", None, "ERROR", 7, urls=["application_1_1"], retry_of="gone"
        ),
        make_listing("e", None, None, "DONE", 3, args=[None], urls=[], retry_of="e"),
        make_listing("f", None, None, "DONE", 3.000002, retry_of="g"),
        make_listing("g", None, "", "CANCELLED", 4, retry_of="f"),
        make_listing("h", "c4", "x", "RUNNING", DAY, urls=[None], retry_of="g"),
        make_listing("h", "c4", "y", "DONE", DAY, listed=DAY + 1, retry_of="g"),
        *(
            make_listing(f"r{n}", "c5", "z", "DONE", n // 2, retry_of=f"r{n - 1}")
            for n in range(6)
        ),
    ]
    return rows + rows[::3]


def log_entries():
    def task_prefix(stage, task_id="1.0"):
        return f"[Executor task launch worker for task {task_id} in stage {stage}.0 (TID 1)] "

    def make_entry(job, seconds, message, severity="INFO", delay=0):
        resource = SERVERLESS_BATCH if job in ("e", "f", None) else CLUSTER_JOB
        return (
            at(seconds),
            at(seconds + delay),
            resource,
            "c1",
            job,
            "logs/x",
            severity,
            message,
        )

    tap_message = "[LogAllLabel] processing 1"
    search_bounds = [NOW - 7200.000001, NOW - 7200, NOW - 60, NOW - 59.999999]
    return _with_ids_and_duplicates(
        [
            *(make_entry("a", seconds, "processing") for seconds in search_bounds),
            make_entry("B", NOW - 100, "processing"),
            make_entry("a", 0, task_prefix("1") + tap_message, delay=2 * DAY),
            make_entry("a", 60, task_prefix("01") + tap_message),
            make_entry(
                "a",
                120.000001,
                task_prefix("1", "2.1")
                + task_prefix("9")
                + tap_message
                + " [LogOddLabel] processing ",
            ),
            make_entry("a", 1000, None, "ERROR"),
            make_entry("a", 1000, "second\nSomeException", "ERROR"),
            make_entry("a", 5000, task_prefix("1" * 19) + tap_message),
            make_entry(
                "a", 9000, "Job: [odd_numbers_count=5, n=1, odd_numbers_count=007]"
            ),
            make_entry("a", 9001, "Job: [n=2]\n"),
            make_entry("a", 9002, "Job: [n=1234567890123456789]"),
            make_entry("B", 9000, "Job: [n=3]: [n=4]"),
            make_entry("c", DAY - 1, "Job: [n=5]"),
            make_entry("d", 1, tap_message + ": [even_numbers_count=6]"),
            make_entry("d", 1, "Job: []"),
            make_entry("e", 2, "Job: [n=7]"),
            make_entry(
                "unlisted", 3, task_prefix("2") + tap_message + " Exception: [n=8]"
            ),
            *(
                make_entry("e", seconds, "slow", "WARNING")
                for seconds in (-1, 0, 60, 5 * DAY)
            ),
            make_entry("f", 60, "no metrics", "ERROR"),
            make_entry(None, 60, "Exception without a job", "ERROR"),
        ]
    )


def container_lines():
    log_prefix = f"{LOG_TIMESTAMP} [main] INFO  A:1 - "
    first_log = {
        1: "before.AnyException",
        2: log_prefix,
        3: "",
        4: "a.OuterException: x",
        20_000: "\tat a.B.c(B.java:1) [x] \\x0a \\ \r\n",
        90_000: "Caused by: a.B$InnerError",
        90_001: "  a.IndentedException",
        90_002: "a.NotAnException really",
        2**40: f"{LOG_TIMESTAMP} [a] INFO b] WARN x[1]:? - t] ERROR y:2 - rest\n",
    }
    second_log = [
        "2025-02-30 10:00:00,123 [main] INFO  A:1 - no such day",
        "Exception",
        f"{LOG_TIMESTAMP} [] FATAL é:123456789 -  padded ",
        f"{LOG_TIMESTAMP} [main] INFO  A:1234567890 - too many digits",
        f"{LOG_TIMESTAMP} [main] info  A:1 - lower case",
        "Caused by: a.B$InnerError: again",
        "] [",
        "]\t[",
    ]
    rows = [
        *(("application_1_1", "one\tcontainer", *line) for line in first_log.items()),
        *(("application_2_2", "two", *line) for line in enumerate(second_log, 1)),
    ]
    return rows + rows[::3]


def metric_series():
    def make_fetch(seconds, metric, batch, location, points):
        point_structs = points and [
            {"end_time": None if time is None else at(time), "value": value}
            for time, value in points
        ]
        return at(seconds), metric, SERVERLESS_BATCH, batch, location, point_structs

    return _with_ids_and_duplicates(
        [
            make_fetch(
                100,
                "m/count",
                "e",
                "x",
                [(60, 5.0), (0, 1.0), (60.000001, 2.0), (2 * DAY, 9.0)],
            ),
            make_fetch(
                200, "m/count", "e", "x", [(60, 4.0), (0, NAN), (None, 1.0), (30, None)]
            ),
            make_fetch(
                200, "m/count", "e", "x", [(60, 3.0), (45, INFINITY), (46, -INFINITY)]
            ),
            make_fetch(200, "m/count", "e", None, [(60, 4.5)]),
            make_fetch(100, "m/count", None, None, [(3599, 1.0), (3600, 1.0)]),
            make_fetch(150, "m/count", None, None, [(3601, 3.0), (3599, 0.5)]),
            make_fetch(100, "gauge", "e", "x", [(30, -1.0)]),
            make_fetch(100, "gauge", "f", "x", []),
            make_fetch(100, "gauge", "f", "x", None),
        ]
    )


def metric_responses():
    def make_series(labels, *points):
        return {
            "metric": {"type": SCHEDULER_MESSAGES_METRIC},
            "resource": {"type": SERVERLESS_BATCH, **labels},
            "points": [
                {"interval": {"endTime": time}, "value": value}
                for time, value in points
            ],
        }

    in_range_ts = "2025-03-07T23:30:00Z"
    values = [10, 2, 2, -1.5, 1e30, "3", "NaN", True, None]
    times = [
        "2025-03-07T23:00:00Z",
        "2025-03-08T01:59:00+02:00",
        "2025-03-07T23:59:00.001Z",
        "soon",
    ]
    response = json.dumps(
        {
            "timeSeries": [
                make_series(
                    {"labels": {"batch_id": "e"}},
                    *((in_range_ts, {"doubleValue": v}) for v in values),
                ),
                make_series(
                    {},
                    (in_range_ts, {"int64Value": "1"}),
                    *((t, {"doubleValue": 1}) for t in times),
                ),
                make_series(
                    {"labels": {"batch_id": "e"}}, (in_range_ts, {"doubleValue": 5})
                ),
            ],
            "next": "",
        }
    )
    escaped = response.replace("/", "\\/")
    malformed = [
        response[:-1],
        response[:-4],
        response + "}",
        response + " x",
        response.replace('"', "'"),
    ]
    payloads = [response, escaped, *malformed, f"[{response}]", "{}", "", None]
    return [(index, at(NOW), payload) for index, payload in enumerate(payloads)]
