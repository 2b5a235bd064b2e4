"""Secret scanning through a trigram inverted index.

Each rule's regular expression is reduced to a Boolean query: alternatives, each
a set of three-letter strings that a match must contain.  An index over the
documents lists, for every such trigram, the documents that hold it; a rule's
candidates are the documents found in the lists of all trigrams of one
alternative.  Only candidates are searched with the expression itself.  A rule
whose matches need not contain any fixed trigram is searched for in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, corpus

# Beyond this many alternatives a query stops being useful.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``pattern`` finds it, and its capture group ``measured`` must be ``at_least`` long.

    ``pattern`` is written in the syntax that Java and Python share.  Matches
    are leftmost and non-overlapping; those too short are dropped afterwards.
    """

    kind: str
    pattern: str
    measured: int = 0
    at_least: int = 1


# The first three kinds are passwords and keys assigned in text, access key ids and long hexadecimal strings;
# the others are credentials with a fixed beginning.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]+", 0, 16),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains whole; empty if there is no such query."""
    runs = _literal_runs(regex_syntax.parse(pattern))
    query = {frozenset(run[i:i + 3] for run in parts for i in range(len(run) - 2)) for parts in runs}
    return [] if frozenset() in query else sorted(query, key=sorted)


def _literal_runs(parsed) -> list[tuple[str, ...]]:
    """For each way through the expression, the literal strings it must contain, in order.

    An empty string between two strings marks a gap, so literals on both sides are not joined.
    """
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in parsed:
        if kind is op.LITERAL:
            found = [(chr(value).lower(),)]
        elif kind is op.SUBPATTERN:
            found = _literal_runs(value[3])
        elif kind is op.BRANCH:
            found = [way for branch in value[1] for way in _literal_runs(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            found = [("",), *_literal_runs(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            found = [(way[0], "", way[-1]) for way in _literal_runs(value[2])]
        else:
            found = [("", "")]
        joined = {(*left[:-1], left[-1] + right[0], *right[1:]) for left, right in product(ways, found)}
        ways = sorted(joined) if len(joined) <= MOST_ALTERNATIVES else [("", "")]
    return ways


def trigram_index(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (``trigram``, id) of the given trigrams over the whole lower-cased texts."""
    text = F.col("folded")
    held = F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams])
    return (docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("folded"))
            .select("id", F.explode(F.array_distinct(F.array_compact(held))).alias("trigram")))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect the postings: (id, ``kinds``), the rules with an alternative whose trigrams the document all holds.

    Lists are intersected per document, so a trigram found everywhere makes no large group.
    """
    held = postings.groupBy("id").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = []
    for kind, query in queries.items():
        ways = [F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(way))))) == len(way) for way in query]
        kinds.append(F.when(_any(ways), F.lit(kind)))
    return held.select("id", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out | condition
    return out


def spans_of(text: Column, rule: SecretRule) -> Column:
    """All matches of ``rule`` in ``text``: an array of (start, end, kind), code points with the end exclusive.

    Matches are marked in the text and the marked text is cut at the marks, which gives
    every match and the text up to the next; adding up their lengths gives the positions.
    """
    clean = F.translate(text, "\x01\x02", "\x03\x03")  # no rule matches control characters
    marked = F.regexp_replace(clean, F.lit(f"(?:{rule.pattern})"), F.lit("\x01$0\x02"))
    pieces = F.split(marked, "\x01")
    first = F.char_length(F.get(pieces, F.lit(0))).cast("long")
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,kind:string,measured:int>>")
    start = F.struct(first.alias("at"), nothing.alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        match = F.substring_index(piece, "\x02", 1)
        end = done["at"] + F.char_length(match)
        measured = F.char_length(F.regexp_extract(match, rule.pattern, rule.measured))
        span = F.struct(done["at"].alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                        measured.alias("measured"))
        return F.struct((done["at"] + F.char_length(piece) - 1).alias("at"),
                        F.concat(done["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(F.slice(pieces, F.lit(2), F.size(pieces)), start, step, lambda done: done["spans"])
    long_enough = F.filter(found, lambda span: span["measured"] >= rule.at_least)
    return F.transform(long_enough, lambda span: F.struct(span["start"], span["end"], span["kind"]))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every secret in every text: one row per input row with the id and ``spans``, ordered by start, then rule order.

    NULL and empty texts have no spans.  Rows that share an id, or have none,
    are each searched in their own text.  Other columns are ignored.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    if indexed:
        trigrams = sorted({t for query in indexed.values() for way in query for t in way})
        found = candidates(trigram_index(docs, trigrams, id_col, text_col), indexed).withColumnRenamed("id", "found_id")
        rows = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    each = []
    for rule in rules:
        # runs too short to count need not be marked; greedy runs of one class make the two forms equal
        quick = rule if rule.pattern != r"[0-9a-f]+" else SecretRule(rule.kind, "[0-9a-f]{%d,}" % rule.at_least)
        searched = F.col("body").rlike(quick.pattern)
        if rule.kind in indexed:
            searched = F.array_contains("kinds", rule.kind)
        each.append(F.when(searched, spans_of(F.col("body"), quick)).otherwise(none))
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    ranked = F.transform(F.concat(*each), lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"]))
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return rows.select(F.col("id").alias(id_col), spans.alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds, and the spans of all kinds."""
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(corpus(spark, folder, "documents")).select(
        "doc_id", *[count(kind) for kind in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
