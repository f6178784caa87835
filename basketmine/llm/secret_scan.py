"""Finding credentials in texts through a trigram inverted index, in DataFrame functions only.

From each rule's regular expression follow the trigrams a match must contain,
as alternatives of sets. The index lists which documents hold each of these
trigrams; intersecting its postings leaves the candidates a rule is run on. A
rule without mandatory trigrams is run on every text. Matching decides in
either case, so the index never changes a result.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most literal texts a part of an expression may expand to before it is taken as free text.
MOST_TEXTS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Matches are leftmost and don't overlap. The last two patterns take whole runs, so their lengths can stand in the pattern.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Published formats of keys and tokens, each with a part that no other text has.
KEY_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("github", r"(?:ghp_|gho_|ghu_|ghs_|ghr_|github_pat_)[A-Za-z0-9_]{36,}"),
    Rule("slack", r"(?:xoxb-|xoxp-|xoxa-|xoxr-|xoxs-)[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"(?:sk_live_|rk_live_)[A-Za-z0-9]{16,}"),
)


def texts_of(parts) -> set[str] | None:
    """All texts that a piece of a parsed expression can match, or None if they are too many to list."""
    found = {""}
    for kind, value in parts:
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            more = texts_of(value[3])
        elif kind is op.BRANCH:
            each = [texts_of(branch) for branch in value[1]]
            more = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            more = texts_of(value[2])
            more = more if more is None or value[0] else more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_TEXTS:
            return None
        found = {a + b for a, b in itertools.product(found, more)}
    return found


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3].lower() for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Conditions on a matching text's trigrams: of each list entry, one set must be there as a whole."""
    conditions, run = [], []
    for part in [*regex_parser.parse(pattern), None]:
        if part is not None and texts_of([*run, part]) is not None:
            run.append(part)
            continue
        sets = {trigrams(t) for t in texts_of(run)}
        if all(sets):
            conditions.append({s for s in sets if not any(other < s for other in sets)})
        run = [part] if part is not None and texts_of([part]) is not None else []
    return conditions


def postings(df: DataFrame, key: str, text: str, wanted: list[str]) -> DataFrame:
    """The inverted index: one row (gram, key) for each of the ``wanted`` trigrams a text holds, in either case."""
    folded = df.select(F.col(key).alias("key"), F.lower(text).alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in wanted)))
    return folded.select(F.explode(held).alias("gram"), "key")


def candidates(index: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """(key, kinds): for each document the kinds whose trigram query its postings meet."""
    held = index.groupBy("key").agg(F.collect_set("gram").alias("grams"))

    def meets(query: list[set[frozenset[str]]]) -> Column:
        whole = lambda grams: reduce(Column.__and__, (F.array_contains("grams", g) for g in sorted(grams)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(whole, sorted(sets, key=sorted))) for sets in query))

    kinds = F.array_compact(F.array(*(F.when(meets(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans (start, number, end) in code points: the texts between matches give the places of the matches."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    span_type = "array<struct<start:int,rule:int,end:int>>"

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        keep = F.length(pair["secret"]) >= rule.min_length
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(span_type).alias("spans"))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def find_secrets(df: DataFrame, *, key: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, the spans (start, rule, end) found in each whole text by start, then rule.

    ``rule`` is the place in ``rules``; places count code points and ``end`` is
    exclusive. Null and empty texts have none. Rows that share a key or have a
    null one are each searched on their own text. An existing column
    ``secrets`` is replaced.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    df = df.drop("secrets")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    if queries:
        wanted = sorted({g for q in queries.values() for sets in q for grams in sets for g in grams})
        chosen = candidates(postings(df, key, text, wanted), queries).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
        searched = df.join(chosen, F.col(key).eqNullSafe(F.col("_key")), "left")
    else:
        searched = df.withColumn("_kinds", F.lit(None).cast("array<string>"))
    found = []
    for i, rule in enumerate(rules):
        here = F.col(text).rlike(rule.pattern)
        if rule.kind in queries:
            here = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & here
        found.append(F.when(here, matches(F.col(text), rule, i)).otherwise(none))
    return searched.select(*df.columns, F.array_sort(F.concat(*found)).alias("secrets"))
