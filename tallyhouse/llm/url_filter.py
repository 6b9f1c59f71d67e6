"""Allow or block web pages by URL.

Site rules and glob patterns are compiled into a single automaton, so each URL is scanned once
regardless of the number of rules. The automaton's input is a dot followed by the host and path,
e.g. ``.www.example.com/en/``. The dot lets ``*.example.com`` match the site and all its subdomains.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from tallyhouse.llm.batches import apply_kernel, sanitize_text
from tallyhouse.llm.wildcards import NO_MATCH, Automaton, escape

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug, spam and advertising sites.
BLOCKED_HOST_WORDS = """
    bet bets betting casino casinos lottery poker slots
    adult escort porn xxx
    cialis pills viagra
    malware phishing spam warez
    ads adserver clicktrack popunder
""".split()
# Paths without prose content: logins, shopping carts and downloads.
BLOCKED_PATHS = """
    wp-admin/** wp-login.php cgi-bin/** login signin cart cart/** checkout checkout/**
    **.apk **.dmg **.exe **.iso **.msi **.torrent
""".split()
BLOCKED_PATTERNS = (
    *(f"*[.-]{word}[.-]*/**" for word in BLOCKED_HOST_WORDS),
    *(f"*/{path}" for path in BLOCKED_PATHS),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_NON_CANONICAL_PATTERN = r"^[^/]*$|[%@:]|//|\./|/\."


class UrlRules:
    """Site rules by their verdict, such as ``{"example.com/en/": "block"}``, and blocked patterns.

    A site rule fits its host and all subdomains, where the path starts with its own. The longest
    that fits decides, and of equally long ones a blocking rule. An address that none fits as it
    is written is judged in canonical form: by the site rules again, then by the ``blocked`` glob
    patterns, and lastly by the ``default``.
    """

    def __init__(
        self,
        sites: Mapping[str, str],
        blocked: Sequence[str] = BLOCKED_PATTERNS,
        default: str = ALLOW,
    ):
        if not {default, *sites.values()} <= {ALLOW, BLOCK} or not all(
            "/" in s for s in sites
        ):
            raise ValueError(
                f"A site rule is host/path, and a verdict is {ALLOW} or {BLOCK}"
            )
        ranked_sites = sorted(
            sites, key=lambda site: (-len(site), sites[site] != BLOCK, site)
        )
        self._automaton = Automaton(
            [*(f"*.{escape(site)}**" for site in ranked_sites), *blocked]
        )
        self._sites = len(ranked_sites)
        # NO_MATCH (-1) indexes the fallback entry at the end of each array.
        self._names = np.array([*ranked_sites, *blocked, None], object)
        self._verdicts = np.array(
            [*map(sites.get, ranked_sites), *[BLOCK] * len(blocked), default]
        )

    def __call__(self, urls: pa.Array) -> dict[str, np.ndarray]:
        matches = self._automaton.first_match(urls)
        is_site_match = (matches != NO_MATCH) & (matches < self._sites)
        needs_recheck = (
            np.asarray(pc.match_substring_regex(urls, _NON_CANONICAL_PATTERN))
            & ~is_site_match
        )
        canonical_urls = [
            _canonicalize_url(url) for url in urls.filter(needs_recheck).to_pylist()
        ]
        matches[needs_recheck] = self._automaton.first_match(
            pa.array(canonical_urls, pa.string())
        )
        return {
            "rule": np.where(is_site_match, self._names[matches], None),
            "verdict": self._verdicts[matches],
            "pattern": np.where(is_site_match, None, self._names[matches]),
        }


def classify_urls(pages: DataFrame, rules: UrlRules) -> DataFrame:
    """Add ``host``, ``path`` and ``verdict`` columns for each ``url``, without a shuffle.

    The host is the ASCII-lowercased text between the first ``://`` and the path, query or fragment.
    ``rule`` is the site rule that matches the raw URL. If there is none, ``pattern`` is the rule
    or pattern that matches the canonical URL, if any.

    A URL that is null, empty or missing ``://`` gets an empty host and path and the default
    verdict. Long URLs are not truncated. Rows are classified independently, so duplicate rows get
    identical results and empty input produces empty output.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    match_key = concat(lit("."), "host", "path")
    return apply_kernel(
        parsed_df, match_key, rules, "rule string, verdict string, pattern string"
    )


def _canonicalize_url(url: str) -> str:
    """Decode percent escapes and remove userinfo, port, trailing dot, dot segments and ``//``."""
    host, _, path = url[1:].partition("/")
    host = unquote(re.sub(r":\d*$", "", host.rpartition("@")[2])).lower().rstrip(".")
    path = "/" + unquote(path).lstrip("/")
    is_directory = path.endswith(("/", "/.", "/.."))
    return f".{host}{posixpath.normpath(path).rstrip('/')}{'/' * is_directory}"
