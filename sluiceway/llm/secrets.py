"""Detect and redact secrets using regex patterns and a characters-per-token heuristic.

A BPE vocabulary encodes natural language with long tokens, but needs a token for every one or two
characters of a random string. A low ratio therefore identifies keys that no pattern matches.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from sluiceway.llm.batches import add_batch_columns, column
from sluiceway.llm.byte_pairs import BytePairs

RANDOM_SECRET_TYPE = "random"
# Secret kind -> (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# High-entropy strings that are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
    (0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}) # digests
    | sha(1|256|384|512)-.*                         # subresource integrity
    | [0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}     # UUID
    | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})             # ULID
    | (?-i:Qm[1-9A-HJ-NP-Za-km-z]{44})              # content identifier
    """,
    re.VERBOSE | re.IGNORECASE,
)
_DIGEST_LABEL_PATTERN = re.compile(
    r"(?i)(md5|sha-?\d+|checksum|digest|etag|commit|integrity)\W{0,4}\Z"
)
# Typical components of names, paths and dates: numbers, words and words with a numeric suffix.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"(\d+T)?\d*Z?|(?:[A-Z]{0,5}[a-z]{2,15}+(?![a-z]))*+(?:[A-Z]{1,15}|[a-z])?\d*"
)
_MIN_VOWEL_RATIO = 0.15
_MIN_DISTINCT_CHARACTERS = 6

Span = tuple[str, int, int]


@dataclass
class SecretScanner:
    """Scanner for secrets that match ``PATTERNS`` or look randomly generated.

    A run of at least ``min_length`` base64 or URL-safe characters is flagged as ``random`` if it
    averages fewer than ``max_chars_per_token`` characters per token and is not a known digest or
    identifier. Prose averages three to five, random hex about 1.7 and random base64 about 1.4.

    An assignment's span covers only its value, so the keyword stays readable after masking. With
    ``whole_matches``, the span extends from the keyword to the end of the value.
    """

    vocabulary: BytePairs
    min_length: int = 20
    max_chars_per_token: float = 1.9
    whole_matches: bool = False

    def scan(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the columns in ``keep`` (default all), adding or replacing a ``spans`` column.

        Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
        Spans are sorted by start, then in ``PATTERNS`` order, with ``random`` last. Different kinds
        may overlap, but a ``random`` span is never fully covered by others. Null or empty text has
        no spans. Produces one output row per input row, without a shuffle.
        """
        schema = "spans array<struct<kind: string, start: int, end: int>>"
        text = make_valid_utf8(column(text_col))
        return add_batch_columns(
            docs, [text], lambda texts: [self.spans(texts)], schema, keep, 4 << 20
        )

    def redact(
        self, docs: DataFrame, *, text_col: str = "text", mask: str = "[REDACTED]"
    ) -> DataFrame:
        """Replace each contiguous run of spans with ``mask``, preserving rows, columns and nulls."""

        def redact_batch(texts: pa.Array) -> list:
            spans_by_row = self.spans(texts)
            masked = [
                _mask_spans(text.as_py(), spans, mask)
                for text, spans in zip(texts, spans_by_row)
                if spans
            ]
            has_secrets = pa.array([bool(spans) for spans in spans_by_row])
            return [
                pc.replace_with_mask(texts, has_secrets, pa.array(masked, texts.type))
            ]

        text_alias = f"c{docs.columns.index(text_col)}"
        aliased_docs = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
        text = make_valid_utf8(text_alias)
        redacted_docs = add_batch_columns(
            aliased_docs,
            [text],
            redact_batch,
            f"{text_alias} string",
            max_bytes=4 << 20,
        )
        return redacted_docs.select(*aliased_docs.columns).toDF(*docs.columns)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans for each text in a batch."""
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in PATTERNS.items():
            span_group = 0 if self.whole_matches else group
            for row, matches in _find_matches(texts, pattern):
                spans_by_row[row] += [
                    (kind, *m.span(span_group))
                    for m in matches
                    if len(m[group]) >= min_length
                ]
        for row, matches in _find_matches(
            texts, rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        ):
            is_covered = np.zeros(len(matches[0].string), bool)
            for _, start, end in spans_by_row[row]:
                is_covered[start:end] = True
            candidates = (
                match for match in matches if not is_covered[slice(*match.span())].all()
            )
            spans_by_row[row] += [
                (RANDOM_SECRET_TYPE, *match.span())
                for match in candidates
                if self._is_random(match)
            ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _is_random(self, match: re.Match) -> bool:
        candidate = match[0]
        if _DIGEST_LABEL_PATTERN.search(
            match.string, max(0, match.start() - 16), match.start()
        ):
            return False
        if _is_allowlisted(candidate.strip("-_")):
            return False
        # BPE merging is quadratic in the input length, so encode long candidates in chunks.
        n_tokens = sum(
            len(self._encode(candidate[i : i + 512]))
            for i in range(0, len(candidate), 512)
        )
        return len(candidate) < self.max_chars_per_token * n_tokens

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        return self.vocabulary.encoding().encode_ordinary


def _is_allowlisted(
    candidate: str, separators: Sequence[str] = ("/", "[-_+=]")
) -> bool:
    """Return whether a string is a digest or identifier, or a path or name composed of them."""
    if len(set(candidate)) < _MIN_DISTINCT_CHARACTERS:
        return True
    if _ALLOWLIST_PATTERN.fullmatch(candidate) or _IDENTIFIER_PART_PATTERN.fullmatch(
        candidate
    ):
        return True
    if candidate.isalpha() and candidate[1:].islower():
        # Compound words in languages with poor vocabulary coverage also split into short tokens.
        return sum(map(candidate.lower().count, "aeiouy")) >= _MIN_VOWEL_RATIO * len(
            candidate
        )
    parts = re.split(separators[0], candidate) if separators else []
    return bool(parts) and all(_is_allowlisted(part, separators[1:]) for part in parts)


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, list[re.Match]]]:
    """Yield matches per row, prefiltering with Arrow's linear-time regex to limit Python work."""
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ).tolist():
        yield row, list(compiled.finditer(texts[row].as_py()))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
