"""Find credentials in documents and tell live ones from copied examples by who has them.

A credential in use belongs to one owner and few repositories. One that turns up with many owners,
or all over the repositories of one, was copied from a manual or a template. So each candidate's
hash is counted over the whole corpus by distinct owners and repositories, and opaque strings that no pattern knows are reported only if their
ownership makes them look live.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.filters import split_by_keys
from shoplens.llm.memory import release_free_memory
from shoplens.sinks.locations import shared_work_dir

# Kinds in the order in which findings at the same place are listed.
KINDS = ["assign", "access", "hex", "opaque"]

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
# Words of a path or identifier, and runs of digits. Those of random strings are short.
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# Texts without any of this have no candidates.
_ANY = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[A-Za-z0-9+/_-]{16}"

_FOUND_TYPE = "array<struct<rank: int, start: int, end: int, value: string>>"
_FOUND = pa.list_(pa.struct({"rank": pa.int32(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()}))


def looks_random(value: str) -> bool:
    """Whether the characters are as mixed as in a generated key, unlike those of a path or an identifier made of words.

    About 1 in 1,000 random strings of 24 letters and digits looks like words, and fewer of the longer ones.
    """
    parts = _PARTS.findall(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return bits >= 3.5 and sum(map(len, parts)) < 3.5 * len(parts)


def credential_candidates(text: str) -> list[dict]:
    """Candidates with their places in code points; ``value`` is the secret part."""
    found = [(0, m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    for m in _OPAQUE.finditer(text):
        mixed = all(re.search(kind, m[0]) for kind in ("[a-z]", "[A-Z]", "[0-9]"))
        # A key can follow a path.
        mixed = mixed and any(looks_random(x) for x in (m[0], *m[0].split("/")) if len(x) >= 24)
        if mixed and not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((3, m.start(), m.end(), m[0]))
    return [dict(zip(("rank", "start", "end", "value"), x, strict=True)) for x in sorted(found, key=lambda x: (x[1], x[0]))]


def _candidates(texts: pa.Array) -> pa.Array:
    possible = pc.match_substring_regex(texts.fill_null(""), _ANY).to_pylist()
    found = pa.array([credential_candidates(text.as_py()) if some else [] for text, some in zip(texts, possible, strict=True)], _FOUND)
    release_free_memory()
    return found


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, at = [], 0
        for span in found:
            if span["live"] and span["end"] > at:
                parts += [text[at : max(at, span["start"])], "[SECRET]" if span["start"] >= at else ""]
                at = span["end"]
        out.append("".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def find_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id", max_owners: int = 4, max_repositories: int = 100, out_col: str = "secrets") -> DataFrame:
    """``docs`` with the array ``out_col`` of the credentials in each text, by place.

    Each has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``n_owners`` and
    ``n_repositories`` of its value in the corpus, and ``live``: at most ``max_owners`` owners and
    ``max_repositories`` repositories. Exact copies of a text count as one repository. Kinds:

    * ``assign``: a value of 12 characters or more given to a password, secret, token or API key
    * ``access``: an access key id; ``hex``: 16 hexadecimal digits or more
    * ``opaque``: 24 characters or more that look random, outside the others, only if live

    A NULL or empty text has an empty array. A NULL owner or repository counts as one of its own.
    Repeated rows get equal results and count once. An existing column named ``out_col`` is
    replaced; all others stay. Values leave the tasks only as hashes.
    """
    shared_work_dir(docs.sparkSession)
    docs = docs.drop(out_col).withColumn("__text_key", F.xxhash64(docs[text_col]))
    candidates = F.arrow_udf(_candidates, _FOUND_TYPE)
    found = docs.select("__text_key", F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"), F.explode(candidates(text_col)).alias("c"))
    found = found.select("__text_key", "owner", "repository", "c.rank", "c.start", "c.end", F.xxhash64("c.value").alias("value")).checkpoint()

    once = found.groupBy("value", "owner", "__text_key").agg(F.min("repository").alias("repository"))
    by_owner = once.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owners = by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories"))
    judged = found.drop("owner", "repository").distinct().join(owners, "value").withColumn("live", (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories))
    span = F.struct("start", "rank", "end", "n_owners", "n_repositories", "live")
    kinds = F.array(*map(F.lit, KINDS))
    per_text = judged.where((F.col("rank") < 3) | F.col("live")).groupBy("__text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    per_text = per_text.select(
        "__text_key",
        F.transform("spans", lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), *(s[x].alias(x) for x in ("start", "end", "n_owners", "n_repositories", "live")))).alias(out_col),
    ).checkpoint()

    some, none = split_by_keys(docs, "__text_key", per_text.select("__text_key"))
    empty = F.array().cast(per_text.schema[out_col].dataType)
    some = some.join(per_text, "__text_key", "left").withColumn(out_col, F.coalesce(out_col, empty))
    return some.unionByName(none.withColumn(out_col, empty)).drop("__text_key")


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", owner_col: str = "source", repository_col: str = "doc_id", max_owners: int = 4, max_repositories: int = 100) -> DataFrame:
    """``docs`` with ``[SECRET]`` for every live credential of :func:`find_secrets`; copied examples stay.

    ``length_col``, if any, follows the new text. Texts without live credentials don't change.
    """
    columns = docs.columns
    found = find_secrets(docs, text_col, owner_col, repository_col, max_owners, max_repositories, "__secrets")
    live = F.exists("__secrets", lambda s: s["live"])
    masked = found.withColumn("__masked", F.when(live, F.arrow_udf(_masked, "string")(F.when(live, F.col(text_col)).otherwise(""), "__secrets")))
    masked = masked.withColumn(text_col, F.coalesce("__masked", text_col))
    if length_col in columns:
        masked = masked.withColumn(length_col, F.when(F.col("__masked").isNotNull(), F.length("__masked")).otherwise(F.col(length_col)))
    return masked.select(*columns)


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts of the known kinds, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "opaque")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
