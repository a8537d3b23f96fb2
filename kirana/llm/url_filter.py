"""Judging web addresses: rules for hosts and paths, and a weighted vocabulary for everything else.

One automaton finds all vocabulary terms of an address in a single pass. A
term counts only where it stands as a word: no letter or digit right before or
after it. One strict term rejects an address, and so do several different
soft terms.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame

from kirana.llm.text import map_rows

STRICT_TERMS = ("porn", "xxx", "casino", "viagra", "escort", "hentai", "warez", "cheap-pills", "free-bets",
                "payday-loans", "sex-cams", "replica-watches", "spam", "adult")
SOFT_TERMS = ("bets", "betting", "pills", "poker", "jackpot", "loans", "dating", "sexy", "crack", "keygen",
              "torrent", "free", "cheap", "bonus", "win", "deals", "click", "ads", "track",
              "tracker", "popup", "farm")
SOFT_LIMIT = 2

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path) of an address; both empty without ``://``. Only A-Z of the host are lower-cased."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


def longest_rule(host: str, path: str, rules: dict[tuple[str, str], str]) -> tuple[str | None, str | None]:
    """The longest rule (as host and path in one text) that fits, and its verdict.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    best = None
    while host:
        for (of, start), verdict in rules.items():
            if of == host and path.startswith(start) and (best is None or len(of + start) > len(best[0])):
                best = of + start, verdict
        host = host.partition(".")[2]
    return best or (None, None)


def vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def term_hits(text: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct strict and soft terms that stand as words in ``text``."""
    hits = set()
    for end, (term, strict) in terms.iter(text):
        before, after = text[end - len(term):end - len(term) + 1] if end >= len(term) else "", text[end + 1:end + 2]
        if not before.isalnum() and not after.isalnum():
            hits.add((term, strict))
    strict_hits = sum(strict for _, strict in hits)
    return strict_hits, len(hits) - strict_hits


def judge_urls(pages: DataFrame, rules: dict[tuple[str, str], str] | None = None,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, verdict (allow or block), strict_hits and soft_hits.

    ``rules`` maps (host, start of the path) to a verdict; the longest fitting
    rule decides, and is null where none fits and the vocabulary decides. A null
    url, or one without ``://``, has an empty host and path, and is judged by its
    whole text. Repeated rows, null ids and empty tables pass through.
    """
    rules = dict(rules or {})
    strict, soft = tuple(strict), tuple(soft)

    def start():
        terms = vocabulary(strict, soft)

        def judge(url):
            host, path = split_url(url)
            rule, verdict = longest_rule(host, path, rules)
            strict_hits, soft_hits = term_hits((url or "").lower(), terms)
            if verdict is None:
                verdict = "block" if strict_hits or soft_hits >= soft_limit else "allow"
            return host, path, rule, verdict, strict_hits, soft_hits
        return judge

    return map_rows(pages, [id_col], [url_col],
                    "host string, path string, rule string, verdict string, strict_hits int, soft_hits int", start)
