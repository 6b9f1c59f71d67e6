"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.jobs import secret_findings
from tallyhouse.llm.secret_scan import LITERAL, find_secrets, redact_secrets, secrets_in
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP01" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

fragments = st.sampled_from(
    [
        *"\"' :=\né😀-",
        "Token",
        "api_key",
        "paſſword",
        "abc",
        "x1y2z3",
        "AKIA",
        "B" * 8,
        "0f" * 6,
    ]
)


def literals(text: str) -> list[str]:
    return [
        text[finding.start : finding.end]
        for finding in secrets_in(text)
        if finding.kind == LITERAL
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(fragments, max_size=25).map("".join))
def test_pattern_findings_match_reference_regexes(text):
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    actual = [finding[:3] for finding in secrets_in(text) if finding.kind != LITERAL]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('dbPwd := "t0p!Value"', ["t0p!Value"]),
        ('let signing_key: &str = "k#9Lm2xQ";', ["k#9Lm2xQ"]),
        ('{"clientCredentials": "ab$12\\"CD"}', ['ab$12\\"CD']),
        ("config['passphrase'] => 'zebra99Lamp'", ["zebra99Lamp"]),
        ("db:\n  pwd: hunter2x  # rotate\n  user: admin123", ["hunter2x"]),
        ("<db><password>n0t@real</password></db>", ["n0t@real"]),
        ('url = "Server=db;Pwd=Xy7#made;User=sa"', ["Xy7#made"]),
        ("run --access-key=Zq81mmPo", ["Zq81mmPo"]),
        (
            'a = "Zx9"\nb = a + "!kQ2"\nc = b\nother = "Untouched1"\nPWD = c',
            ["Zx9", "!kQ2"],
        ),
        ('PART=Qw3rty\nAUTHORIZATION="x-${PART}"', ["Qw3rty", "x-"]),
        ('pwd = "Ab1"\npwd += "Cd2!"', ["Ab1", "Cd2!"]),
        ('v = "Old1value"\nv = "New2value"\npwd = v', ["New2value"]),
    ],
)
def test_detects_literals_at_source_location(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/etc/App1/conf"',
        'public_key = "AbC123xyz"',
        'pwd = "${DB_PWD}"',
        'pwd = "<your pwd>"',
        'pwd = "********"',
        "pwd = read_from_vault(name)",
        'v = "Old1value"\nv = ask()\npwd = v',
        "The key: patience\nMy secret: a good night of sleep.",
        'token = "a small gift"',
        'pwd = "unclosed\nThey said "hello" and left.',
        "See https://example.com/a?page=2 at 10:30.",
        prose(1),
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert secrets_in(text) == []


@pytest.mark.parametrize("name", ["passphrase", "password"])
@pytest.mark.parametrize("quote", ['"', "'", "`", '"' * 3, "'" * 3])
@pytest.mark.parametrize(
    "value", ["correct horse battery staple", "Zx9!kQ2w", "\nmade up\nkey\n"]
)
def test_detects_full_passphrases_and_multiline_strings(name, quote, value):
    assert literals(f"{name} = {quote}{value}{quote}\nuser = 'someone'") == [value]


def test_scans_scripts_embedded_in_strings():
    assert literals("script = `\npwd = 'Ab1' + 'Cd2!'\n`") == ["Ab1", "Cd2!"]


def test_literal_finding_reports_assignment_target():
    (finding,) = secrets_in('x = "Zx9!kQ2w"\ndb.pwd = x')
    assert (finding.target, finding.score) == ("db.pwd", 1)


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a='x'+",
        "a = a + a\n",
        'a="',
        "<a>",
        "a:",
        "a",
        "${",
        'a="""\n',
        "'\na='+",
        "a=`\\",
    ],
)
def test_scan_time_is_linear_on_adversarial_input(unit):
    start = time.process_time()
    secrets_in('a = "seed"\npwd=' + unit * 30_000)
    assert time.process_time() - start < 5


def test_scans_and_redacts_edge_case_rows(spark, small_slices):
    long_text = prose(1, 20_000)
    leaks = [f'😀 token = "{HEX}" and {ACCESS}', f"{long_text}\npwd = 'Zx9!kQ2w'"] * 2
    documents = with_conflicting_columns(
        table(spark, [*EDGE_CASE_TEXTS, *leaks]), "secrets"
    )

    kinds = [
        [finding["kind"] for finding in row["secrets"]]
        for row in sorted_records(find_secrets(documents))
    ]
    assert (
        kinds
        == [[]] * len(EDGE_CASE_TEXTS) + [["assign", "hex", "access"], ["literal"]] * 2
    )

    redacted = redact_secrets(documents)
    masked = [
        '😀 token = "[SECRET]" and [SECRET]',
        f"{long_text}\npwd = '[SECRET]'",
    ] * 2
    assert redacted.columns == documents.columns
    assert [row["text"] for row in sorted_records(redacted)] == [
        *EDGE_CASE_TEXTS,
        *masked,
    ]
    assert not any(map(secrets_in, masked))
    assert find_secrets(table(spark, [])).isEmpty()


def test_report_spans_use_code_point_offsets(spark, tmp_path):
    documents = table(spark, [f"é token={HEX}\npwd='Zx9!kQ2w'"], [None])
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_findings(spark, str(tmp_path))
    pattern_spans = "assign:2:40,hex:8:40"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    assert by_key(report, *report.columns) == {
        None: (1, 0, 1, digest, f"{pattern_spans},literal:46:54")
    }
