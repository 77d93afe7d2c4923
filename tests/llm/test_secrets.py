"""Secret detection tests. All keys and passwords are fake and grant no access."""

import base64
import hashlib
import random
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluiceway.llm import queries
from sluiceway.llm.secrets import SecretScanner
from tests.support import assert_same_rows, read_dataset_rows, rows_of

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000TEST"
FAKE_SECRET_KEY = "q7Zx9KpW2vLm8RtY4nBc6HsJ"


@pytest.fixture
def scanner(vocabulary):
    return SecretScanner(vocabulary)


@pytest.mark.parametrize(
    "text, spans",
    [
        ("🙂é API_key' : 'twelve.chars'", [("assign", 15, 27)]),
        ("password=eleven.char", []),
        ("token=secret=twelve.chars", [("assign", 6, 25)]),
        ("token=secret: twelve.chars", []),
        ("to\N{KELVIN SIGN}en=twelve.chars token\t=twelve.chars", []),
        (f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}", [("access", 0, 18)]),
        (f"secret={FAKE_ACCESS_KEY}", [("assign", 7, 25), ("access", 7, 25)]),
        ("x0123456789abcdefx 0123456789abcde", [("hex", 1, 17)]),
        (f"é use {FAKE_SECRET_KEY}.", [("random", 6, 30)]),
        (f"token={FAKE_SECRET_KEY}", [("assign", 6, 30)]),
        (f"checksum: {FAKE_SECRET_KEY}", []),
    ],
)
def test_detects_secret_spans(scanner, text, spans):
    assert scanner.spans(pa.array([text])) == [spans]


def test_detects_random_keys(scanner):
    rng = random.Random(0)
    encoders = (base64.b64encode, base64.urlsafe_b64encode, base64.b32encode)
    keys = [
        encode(rng.randbytes(size)).decode()
        for encode in encoders
        for size in range(16, 100)
    ]
    assert sum(map(bool, scanner.spans(pa.array(keys)))) >= 0.98 * len(keys)


def test_ignores_digests_identifiers_and_long_words(scanner):
    digest = hashlib.sha256(b"x")
    non_secrets = [
        digest.hexdigest().upper(),
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        f"/v2/users/{uuid.uuid5(uuid.NAMESPACE_URL, 'x')}/avatar",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractXMLHttpRequestFactory2",
        "x86_64-pc-linux-gnu-gcc-12",
        "IMG_20250305_101500_0001",
        "Donaudampfschifffahrtsgesellschaft",
        "+-" * 30,
    ]
    assert scanner.spans(pa.array(non_secrets)) == [[]] * len(non_secrets)


def test_secret_spans_match_regex_reference(spark, small_data):
    def build_expected_row(row):
        assignments = [m.span(1) for m in re.finditer(r'(token = "\w+)"', row["text"])]
        hex_runs = [
            m.span() for m in re.finditer("[0-9a-f]+", row["text"]) if len(m[0]) >= 16
        ]
        spans = sorted(
            [(*span, "assign") for span in assignments]
            + [(*span, "hex") for span in hex_runs]
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        return row["doc_id"], len(assignments), 0, len(hex_runs), digest, serialized

    expected = map(build_expected_row, read_dataset_rows(small_data, "documents"))
    assert_same_rows(queries.secret_spans(spark, small_data), expected)


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = [
        ("🙂é API_key' : 'twelve.chars'", "assign:3:27"),
        ("password=eleven.char", ""),
        ("token=secret=twelve.chars", "assign:0:25"),
        (f"secret={FAKE_ACCESS_KEY}", "assign:0:25,access:7:25"),
        ("0123456789abcdeapikey=twelve.chars", "hex:0:16,assign:15:34"),
        (f"token={FAKE_SECRET_KEY}", "assign:0:30"),
        (None, ""),
    ]
    docs = pa.table({"doc_id": range(len(cases)), "text": [text for text, _ in cases]})
    pq.write_table(docs, tmp_path / "documents.parquet")

    def build_expected_row(doc_id, serialized):
        counts = map(serialized.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = [
        build_expected_row(doc_id, serialized)
        for doc_id, (_, serialized) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
