"""Detect and redact credentials in text.

Three regex patterns match common credential formats. In addition, the text is parsed into
assignments and constants are propagated between variables. Each constant is scored by the
sensitivity of the variable name it reaches and by how closely it resembles a credential. Its
source literals are reported at their original positions, however far they are from that variable.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.llm.assignments import Assignment, parse_assignments
from tallyhouse.llm.batches import apply_kernel, temp_column_name, sanitize_text

# Maps each kind to a regex that captures the secret value, and that value's minimum length.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LITERAL = "literal"
KINDS = [*PATTERNS, LITERAL]
MIN_SCORE = 0.5
MIN_LITERAL_CHARS = 6

# Confidence that a variable holds a credential, by word or pair of adjacent words in its name.
NAME_WEIGHTS = {
    **dict.fromkeys(
        "password passwd passphrase pwd secret credential credentials".split(), 1.0
    ),
    **dict.fromkeys(
        "apikey accesskey privatekey signingkey encryptionkey masterkey".split(), 1.0
    ),
    **dict.fromkeys("token bearer authorization".split(), 0.9),
    **dict.fromkeys("auth pass key salt".split(), 0.55),
}
# Name suffixes that indicate credential metadata, and words that indicate a non-secret value.
NON_SECRET_SUFFIXES = frozenset(
    "count dir env field file header hint id label length name path prompt size type url".split()
)
NON_SECRET_WORDS = frozenset("cache foreign primary public sort".split())

_COMPILED_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{24}"
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)\$?\{.*\}|\$[A-Z_]+|<.*>|\[.*\]|%\(?\w+\)?[s%]|your[ _-].*"
    r"|change[ _-]?me|example|placeholder|redacted|required|optional|string|undefined"
)
_SPAN_DDL = "kind string, start bigint, end bigint, value_start bigint, target string, score double"


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    target: str | None = None
    score: float = 1.0


def find_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are in code points and ``end`` is exclusive. Secrets are sorted by start, then by kind
    in ``KINDS`` order, and different kinds may overlap. An ``assign`` span starts at its keyword,
    and its value starts at ``value_start``. A ``literal`` is a span not covered by any pattern; it
    has the ``target`` variable it propagates to and a ``score`` of at least ``min_score``.

    Null or empty text yields an empty array, and long text is not truncated. Rows are scanned
    independently without a shuffle, so duplicate rows get identical results and empty input
    produces empty output.
    """

    def kernel(texts: pa.Array) -> dict:
        row_secrets = dict(_secrets_by_row(texts, min_score))
        return {
            "secrets": [
                list(map(tuple, row_secrets.get(row, []))) for row in range(len(texts))
            ]
        }

    return apply_kernel(
        documents, sanitize_text(), kernel, f"secrets array<struct<{_SPAN_DDL}>>"
    )


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret value that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping secrets share one mask. All rows, null texts and other columns are preserved.
    """

    def kernel(texts: pa.Array) -> dict:
        redacted = [None] * len(texts)
        for row, secrets in _secrets_by_row(texts, min_score):
            redacted[row] = _mask_secrets(texts[row].as_py(), secrets, mask)
        return {redacted_col: redacted}

    redacted_col = temp_column_name()
    scanned_df = apply_kernel(
        documents, sanitize_text(), kernel, f"{redacted_col} string"
    )
    return scanned_df.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def secrets_in(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    candidates = [
        Secret(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    candidates += _find_sensitive_literals(text, min_score)
    secrets, max_end = [], 0
    for secret in sorted(
        candidates, key=lambda span: (span.start, KINDS.index(span.kind))
    ):
        if secret.kind != LITERAL or secret.end > max_end:
            secrets.append(secret)
            max_end = max(max_end, secret.end)
    return secrets


def _secrets_by_row(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[int, list[Secret]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        if secrets := secrets_in(texts[row].as_py(), min_score):
            yield row, secrets


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Secret]:
    propagated: dict[Assignment, tuple[float, str]] = {}
    # Constants propagate forward, so a single reverse pass carries each score to all its sources.
    for assignment in reversed(list(parse_assignments(text))):
        sensitivity = _score_name_sensitivity(assignment.name)
        direct_match = (
            sensitivity * _score_value_plausibility(assignment, sensitivity),
            assignment.name,
        )
        score, target = best_match = max(
            direct_match, propagated.get(assignment, direct_match)
        )
        if score >= min_score:
            for source in assignment.sources:
                propagated[source] = max(best_match, propagated.get(source, best_match))
            for start, end in assignment.literals:
                if not _PLACEHOLDER.fullmatch(text, start, end):
                    yield Secret(LITERAL, start, end, start, target, score)


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if (
        not words
        or words[-1] in NON_SECRET_SUFFIXES
        or not NON_SECRET_WORDS.isdisjoint(words)
    ):
        return 0.0
    compounds = map("".join, pairwise(words))
    return max(NAME_WEIGHTS.get(word, 0.0) for word in (*words, *compounds))


def _score_value_plausibility(value: Assignment, sensitivity: float) -> float:
    """Score how closely a value resembles a credential, from 0 to 1.

    Quoting, length and mixed character classes raise the score; sentence-like values score lower.
    A quoted phrase under a name with maximum sensitivity counts as a passphrase, not a sentence.
    """
    if value.size < MIN_LITERAL_CHARS or len(value.alphabet) < 4:
        return 0.0
    predicates = (
        str.islower,
        str.isupper,
        str.isdigit,
        lambda char: char in "!#$%&*+/=?@^~",
    )
    n_char_classes = sum(
        any(map(predicate, value.alphabet)) for predicate in predicates
    )
    is_sentence = " " in value.alphabet and not (value.quoted and sensitivity == 1)
    points = (
        2 + 2 * value.quoted + 2 * n_char_classes + (value.size >= 20) - 4 * is_sentence
    )
    return min(max(points, 0), 10) / 10


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
