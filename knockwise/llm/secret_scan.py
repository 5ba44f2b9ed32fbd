"""Secrets in texts, told apart from examples by corpus-wide ownership.

Three patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal strings.  Two wider patterns find random-looking strings and
private keys, most of which may be harmless.

The values of all findings are hashed and counted over the whole corpus by the
repositories and owners that hold them.  A value that several owners share
has been copied from documentation or a sample; one that few hold looks live.
Every finding is listed, and marked as live or not.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwise.llm.common import broadcast_if_small, save

# The last two are the wider ones; findings that start together come in this order.
KINDS = ("assign", "access", "hex", "random", "private_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
# Access keys and hexadecimal strings of the least length lie within such runs.
_LONG_RUN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
# What stands between the lines of a key: line breaks, also escaped ones, the
# quotes and operators that join string literals, and marks of comments or quotations.
_KEY_BREAK = r"""(?:\\+(?:u000[ad]|[nrt])?+|["'`][\s+.,&\\]*+["'`]|[\s"'`>#*|.,;])"""
_PRIVATE_KEY = re.compile(
    rf"""-----BEGIN\x20[A-Z\x20]{{0,40}}PRIVATE\x20KEY-----
    (?:{_KEY_BREAK}*+[A-Za-z]++(?:-[A-Za-z]++)++:\x20*+(?:(?!-----)[^\s\\"'`])++)*+  # headers, as in encrypted keys
    (?:(?P<whole>(?:{_KEY_BREAK}|[A-Za-z0-9+/=])*+)-----END\x20[A-Z\x20]{{0,40}}PRIVATE\x20KEY-----
    |(?P<cut>(?:\\+[nrt]|[A-Za-z0-9+/=\s])*+))""",
    re.VERBOSE,
)
_BETWEEN_KEY_LINES = re.compile(_KEY_BREAK)
# Keys of one type and length start alike, for up to 88 characters.
_TELLING_KEY_PART = 128
_FINDING = "array<struct<start:int,end:int,kind:int,value:long>>"


def _key_body(found: re.Match) -> str | None:
    """The key without headers and line breaks; None if too little of it is there to know it by."""
    body = _BETWEEN_KEY_LINES.sub("", found["whole"] or found["cut"] or "")
    return body if body and (found["whole"] or len(body) >= _TELLING_KEY_PART) else None


def find_candidates(text: str | None) -> list[tuple[int, int, int, int | None]]:
    """Start, end, number of the kind and hash of the value of every finding, in order.

    A private key of which the text holds too little has no hash.
    """
    found: list[tuple[int, int, int, str | None]] = []
    if not text:
        return []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [m.span() for m in _LONG_RUN.finditer(text)]
    for a, b in runs:
        found += [(*m.span(), 1, m[0]) for m in _ACCESS.finditer(text, a, b) if len(m[0]) >= 20]
        found += [(*m.span(), 2, m[0]) for m in _HEX.finditer(text, a, b) if len(m[0]) >= 24]
    if "PRIVATE KEY-----" in text:
        found += [(*m.span(), 4, _key_body(m)) for m in _PRIVATE_KEY.finditer(text)]
    found.sort(key=lambda f: f[:3])
    covered = [f[:2] for f in found]
    for a, b in runs:
        if _looks_random(text[a:b]) and not any(a < end and start < b for start, end in covered):
            found.append((a, b, 3, text[a:b]))
    found.sort(key=lambda f: f[:3])
    return [
        (a, b, kind, None if value is None else xxhash.xxh64_intdigest(value) - (1 << 63)) for a, b, kind, value in found
    ]


def _looks_random(value: str) -> bool:
    digits = sum(map(str.isdigit, value))
    return digits >= 3 and any(map(str.isupper, value)) and any(map(str.islower, value)) and len(set(value)) >= 12


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """One row per document: ``id`` and ``findings``, ordered by start and kind.

    A finding has ``start`` and ``end`` (code points, end exclusive),
    ``kind``, the numbers of ``owners`` and ``repositories`` that hold its
    value, and ``live``: fewer than ``example_owners`` owners do.  A private
    key of which the text holds too little to compare counts as held once.  A NULL
    owner or repository counts as one; a NULL text has no findings.
    """

    @F.pandas_udf(_FINDING)
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind", "value"), f)) for f in find_candidates(t)] for t in texts])

    text = F.col(f"`{text_col}`")
    scanned = save(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.col(f"`{repository_col}`").alias("repository"),
            F.col(f"`{owner_col}`").alias("owner"),
            # Tells rows apart that share an id.
            F.xxhash64(F.col(f"`{id_col}`"), text).alias("row_key"),
            candidates(text).alias("found"),
        )
    )
    hits = scanned.where(F.size("found") > 0)
    owned = (
        hits.select("owner", "repository", F.explode("found.value").alias("value"))
        .where("value IS NOT NULL")
        .groupBy("value", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    # Most values have one repository and one owner; only the others are looked up.
    shared = broadcast_if_small(save(owned.where("repositories > 1")))
    one = F.lit(1).cast("long")
    kinds = F.array(*(F.lit(k) for k in KINDS))
    judged = (
        hits.select("row_key", F.inline("found"))
        .distinct()
        .join(shared, "value", "left")
        .withColumn("owners", F.coalesce("owners", one))
        .withColumn("repositories", F.coalesce("repositories", one))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("findings"))
    )

    def named(f: Column) -> Column:
        return F.struct(
            f["start"].alias("start"),
            f["end"].alias("end"),
            F.get(kinds, f["kind"]).alias("kind"),
            f["owners"].alias("owners"),
            f["repositories"].alias("repositories"),
            (f["owners"] < example_owners).alias("live"),
        )

    return scanned.join(judged, "row_key", "left").select(
        "id", F.coalesce(F.transform("findings", named), F.array()).alias("findings")
    )
