"""Tests for URL filtering. All URLs in this file are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.jobs import SITE_RULES, url_verdicts
from tallyhouse.llm.url_filter import UrlRules, classify_urls
from tallyhouse.llm.wildcards import NO_MATCH, Automaton
from tests.llm.corpus import sorted_records, table, with_conflicting_columns
from tests.support.world import records

GLOB_TO_REGEX = {
    "*a": "[^/]*a",
    "**/": ".*/",
    "?": "[^/]",
    "[.-]": "[.-]",
    "\\*": r"\*",
    ".": r"\.",
}
globs = st.lists(st.sampled_from([*GLOB_TO_REGEX, "a", "é", "/"]), max_size=5)

LONG_PATH = "/es/" + "x" * 20_000
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "http://Example.COM/en/a?b=/c#d",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?x=/en/", "example.com", "", None, "allow"),
    ("https://É.example.org/a.net/es/", "É.example.org", "/a.net/es/", None, "allow"),
    ("x://net/fr/\n://y", "net", "/fr/\n://y", "net/fr/", "block"),
    (f"http://example.net{LONG_PATH}", "example.net", LONG_PATH, "net/es/", "block"),
    (
        "http://u@example.net.:80/a/../%65s/",
        "u@example.net.:80",
        "/a/../%65s/",
        None,
        "block",
    ),
    ("http://big-casino.example.org", "big-casino.example.org", "", None, "block"),
    ("http://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    (
        "http://alphabets.example.org/casino/",
        "alphabets.example.org",
        "/casino/",
        None,
        "allow",
    ),
    ("http://example.org/files/a.exe", "example.org", "/files/a.exe", None, "block"),
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    patterns=st.lists(globs, max_size=8),
    padding=st.integers(0, 130),
    texts=st.lists(st.text("aé/.*", max_size=6), max_size=10),
)
def test_automaton_matches_equivalent_regexes(patterns, padding, texts):
    # The first pattern is only padding, shifting the others across machine word boundaries.
    patterns = [["x"] * (padding + 1), *patterns]
    regexes = [
        "".join(GLOB_TO_REGEX.get(token, token) for token in glob) for glob in patterns
    ]
    expected = [
        next(
            (n for n, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    automaton = Automaton(["".join(glob) for glob in patterns])
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_parses_and_classifies_urls(spark):
    cases = CASES * 2
    pages_df = table(spark, [""] * len(cases), url=[url for url, *_ in cases])
    actual = sorted_records(
        classify_urls(
            with_conflicting_columns(pages_df, "host", "rule"), UrlRules(SITE_RULES)
        )
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert [tuple(row[name] for name in columns) for row in actual] == cases
    assert classify_urls(table(spark, [], url=[]), UrlRules(SITE_RULES)).isEmpty()


def test_longest_matching_rule_takes_precedence_on_sample_data(spark, sample_source):
    def matches(rule: str, row: dict) -> bool:
        host, _, path = rule.partition("/")
        return f".{row['host']}".endswith(f".{host}") and row["path"].startswith(
            f"/{path}"
        )

    rows = records(url_verdicts(spark, sample_source))
    for row in rows:
        longest = max(
            (rule for rule in SITE_RULES if matches(rule, row)), key=len, default=None
        )
        assert row["rule"] == longest
        assert row["verdict"] == SITE_RULES.get(
            longest, "block" if row["pattern"] else "allow"
        )
    assert {row["rule"] for row in rows} >= {
        None,
        "com/",
        "example.com/en/",
        "net/es/",
        "net/fr/",
    }


def test_ties_resolve_to_block_and_rules_match_literally():
    rules = UrlRules(
        {"a.org/": "allow", "org/b*": "block"}, blocked=[], default="block"
    )
    actual = rules(pa.array([".a.org/b*", ".a.org/bc", ".c.org/"]))
    assert actual["rule"].tolist() == ["org/b*", "a.org/", None]
    assert actual["verdict"].tolist() == ["block", "allow", "block"]
    with pytest.raises(ValueError):
        UrlRules({"org": "allow"})
