"""Finding and masking secrets in text: known forms of credentials, and strings too random to be words.

Besides three known forms, every long unbroken string is scanned with a
sliding window whose Shannon entropy is kept up to date from character
counts, one character in and one out. Each character class has its own window
and threshold. Names, paths and titles run together can look as mixed, but are made of words: a window in which
enough neighbouring letters are common pairs is no secret. A known credential inside such a string, or a part of it that holds a
phrase of the allow-list, is cut out, and what stands beside it is scanned on its own.
"""

from __future__ import annotations

import math
import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.text import map_rows

# Known forms in the order in which they are listed at equal starts; the secret has a least length.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 12, 18

# Character classes of random strings: what a candidate looks like, window length, least bits per character in a window.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]+"), 20, 3.0),
    ("alphanumeric", re.compile(r"[A-Za-z0-9]+"), 20, 3.3),
    ("base64", re.compile(r"[A-Za-z0-9+/_-]+"), 20, 3.3),
)
# The most common pairs of letters in English words, and the least share of them among a window's pairs if it is made of words.
COMMON_PAIRS = frozenset("""
ab ac ad ag ai al am an ap ar as at ay bl bu ca ce ch ci ck cl co ct cu de di do ea ec ed ee el em en ep er es et ev ex ey
fe fi fo fr ge gh ha he ho ht ic id ie if ig il im in io ir is it iv ke la ld le li ll lo lu ly ma me mi mo mp na nc nd ne ng ni
no ns nt oc od of ol om on oo op or os ot ou ov ow pa pe pl po pr ra re ri ro rs rt ry sa se sh si so sp ss st su ta te th ti to
tr ts tu ty ul un up ur us ut ve vi wa we wh wi wo""".split())
WORDLIKE = 0.36
# Phrases (lower case) of long strings that are no secrets: placeholders, alphabets, integrity hashes, address parts.
ALLOWED = ("example", "placeholder", "changeme", "xxxxxxxx", "00000000", "abcdefghij", "0123456789",
           "sha256-", "sha384-", "sha512-", "www/", "http")
# What parts of a string stand between, and the rest of an integrity hash, which may hold such characters itself.
SEPARATORS = "/+_-"
PART_REST = re.compile(r"[^/+_-]*")
DIGEST = re.compile(r"(?:[a-z0-9+/]{86}|[a-z0-9+/]{64}|[a-z0-9+/]{43})(?![a-z0-9+/])")


def oddness(first: str, second: str) -> float:
    """How a pair of characters speaks against words: below 0 for common pairs, above for others with a letter, else 0."""
    if (first + second).lower() in COMMON_PAIRS:
        return WORDLIKE - 1
    return WORDLIKE if first.isalnum() and second.isalnum() and (first.isalpha() or second.isalpha()) else 0.0


def random_span(string: str, window: int, least_bits: float) -> tuple[int, int] | None:
    """From the first to the last character that lies in a window of at least ``least_bits`` of entropy and isn't made of words.

    With counts c in a window of n characters the entropy is
    log2(n) - sum(c log2 c) / n, so a step changes only two terms of the sum.
    """
    if len(string) < window:
        return None
    weight = [c * math.log2(c) if c else 0.0 for c in range(window + 2)]
    most = (math.log2(window) - least_bits) * window + 1e-9
    pairs = [0.0, *map(oddness, string, string[1:])]
    odd = 0.0  # above 0 if too few of the window's pairs are common
    counts: dict[str, int] = {}
    total, first, last = 0.0, -1, -1
    for i, char in enumerate(string):
        c = counts.get(char, 0)
        total += weight[c + 1] - weight[c]
        counts[char] = c + 1
        if i >= window:
            old = string[i - window]
            c = counts[old]
            total += weight[c - 1] - weight[c]
            counts[old] = c - 1
            odd -= pairs[i - window + 1]
        odd += pairs[i]
        if i >= window - 1 and total <= most and odd > -1e-9:
            first, last = (i - window + 1 if first < 0 else first), i + 1
    return None if first < 0 else (first, last)


@cache
def any_phrase(phrases: tuple[str, ...]) -> re.Pattern:
    """Finds the phrases, the longest where several start."""
    return re.compile("|".join(map(re.escape, sorted(phrases, key=len, reverse=True))) or "(?!)")


def allowed_parts(string: str, phrases: tuple[str, ...]) -> list[tuple[int, int]]:
    """(start, end) of the parts of ``string`` that hold a phrase, in order.

    A part ends at the next separator. A phrase that ends in a slash covers nothing
    after it; one that ends in a hyphen covers the integrity hash or part that follows.
    """
    low, found, at = string.lower(), [], 0
    while m := any_phrase(phrases).search(low, at):
        start, end = m.start(), m.end()
        while start > at and low[start - 1] not in SEPARATORS:
            start -= 1
        if not m[0].endswith("/"):
            digest = DIGEST.match(low, end) if m[0].endswith("-") else None
            end = (digest or PART_REST.match(low, end)).end()
        found.append((start, end))
        at = end
    return found


def secret_spans(text: str, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, by start and kind; positions count code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    known = sorted(found)
    passed = reach = 0  # known secrets that start before the candidate's end, and how far all that is cut out reaches
    for m in CANDIDATE.finditer(text):
        cuts = [(m.start() + start, m.start() + end) for start, end in allowed_parts(m[0], allowed)]
        while passed < len(known) and known[passed][0] < m.end():
            cuts.append((known[passed][0], known[passed][2]))
            passed += 1
        reach = max(reach, m.start())
        for cut, after in [*sorted(cuts), (m.end(), m.end())]:
            string, start = text[reach:cut], reach
            reach = max(reach, after)
            if len(string) < len(m[0]):
                start += len(string) - len(string.lstrip(SEPARATORS))
                string = string.strip(SEPARATORS)
            if not string:
                continue
            _, _, window, bits = next(c for c in CLASSES if c[1].fullmatch(string))
            if span := random_span(string, window, bits):
                found.append((start + span[0], 3, start + span[1]))
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (start, kind, end) by start, then kind.

    Kinds: ``assign`` (a value given to a password, token or key), ``access``
    (a cloud access key id), ``hex`` (16 or more hexadecimal digits) and
    ``entropy`` (a random string of no other kind). Positions count code
    points, the end is exclusive. Null and empty texts have no secrets; repeated
    rows, null ids and empty tables pass through.
    """
    def start():
        return lambda text: ([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in secret_spans(text or "", allowed)],)

    return map_rows(docs, [id_col], [text_col], "secrets array<struct<start:long,kind:string,end:long>>", start)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_text(text: str | None, allowed: tuple[str, ...] = ALLOWED) -> str | None:
    """``text`` with each secret (overlapping ones as one) replaced by its kind in brackets."""
    spans = secret_spans(text or "", allowed)
    if not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The same rows and columns with every secret in the text masked, and the length column, if any, kept true.

    Null texts stay null.
    """
    rest = [c for c in docs.columns if c not in (text_col, length_col)]
    lengths = [length_col] if length_col in docs.columns else []

    def start():
        def mask(text, *length):
            masked = mask_text(text, allowed)
            return (masked, *([len(masked)] if masked != text else length)) if length else (masked,)
        return mask

    fields = f"`{text_col}` string" + "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in lengths)
    return map_rows(docs, rest, [text_col, *lengths], fields, start).select(*docs.columns)
