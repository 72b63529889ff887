"""Scanning for secrets with a trigram index.

From each rule's pattern follows which trigrams a text must have to match,
as a Boolean query.  An index lists, for the trigrams of all queries, the
documents that have them; a document is searched with a rule only if its
postings satisfy the rule's query.  Rules without mandatory trigrams are
tried on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import small_side, stored, text_version


@dataclass(frozen=True)
class Rule:
    """``body`` is the group that must have ``least`` characters; shorter matches are dropped without another try."""

    kind: str
    pattern: str
    body: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
#: More alternative strings than this end a run of literals.
ALTERNATIVES = 64
NO_SPANS = "cast(array() as array<struct<start:int,place:int,end:int,kind:string>>)"

Query = list[list[frozenset[str]]]


def strings(part) -> set[str] | None:
    """All strings that a part of a pattern matches, lower-cased, if they are few."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return joined(value[-1])
    if kind == "BRANCH":
        found = [joined(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[1] == 1 and (found := joined(value[2])) is not None:
        return found | {""} if value[0] == 0 else found
    return None


def joined(parts) -> set[str] | None:
    found = {""}
    for part in parts:
        more = strings(part)
        if more is None or len(found) * len(more) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """What every matching text has: all of the clauses, of each clause all trigrams of one set.

    An empty list demands nothing.
    """
    runs, run = [], {""}
    for part in regex_parser.parse(pattern):
        more = strings(part)
        if more is None or len(run) * len(more) > ALTERNATIVES:
            runs, run = [*runs, run], more or {""}
        else:
            run = {a + b for a in run for b in more}
    clauses = []
    for run in [*runs, run]:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return clauses


def satisfied(query: Query, grams: Column) -> Column:
    every = lambda s: reduce(Column.__and__, [F.array_contains(grams, g) for g in sorted(s)])
    return reduce(Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in query])


def build_index(rows: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: a row per trigram and document that has it, in whatever case."""
    pattern = "(?=(" + "|".join(map(re.escape, trigrams)) + "))"
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(pattern), F.lit(1)))
    return stored(rows.select("doc_id", "text_version", F.explode(found).alias("trigram")), "trigrams")


def matches(rule: Rule, order: int) -> Column:
    """Spans of a rule's matches: the text is cut at them, and the lengths of the pieces add up to their places."""
    p = "'" + rule.pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(
        f"""aggregate(
            arrays_zip(split(text, {p}, -1), regexp_extract_all(text, {p}, 0), regexp_extract_all(text, {p}, {rule.body})),
            named_struct('at', 0, 'out', {NO_SPANS}),
            (a, piece) -> named_struct(
                'at', a.at + length(piece.`0`) + coalesce(length(piece.`1`), 0),
                'out', if(length(piece.`2`) >= {rule.least},
                    concat(a.out, array(named_struct(
                        'start', a.at + length(piece.`0`), 'place', {order}, 'end', a.at + length(piece.`0`) + length(piece.`1`), 'kind', '{rule.kind}'))),
                    a.out)),
            a -> a.out)"""
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` (kind, start, end in code points, end exclusive) of every row's whole text.

    Per rule the matches are leftmost and do not overlap; spans are sorted
    by start, then in the rules' order.  A null text has none.  Rows that
    repeat an id are kept each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), text.alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if queries:
        index = build_index(rows, sorted({g for q in queries.values() for clause in q for s in clause for g in s}))
        held = index.groupBy("doc_id", "text_version").agg(F.collect_set("trigram").alias("grams"))
        to_try = F.array_compact(F.array(*[F.when(satisfied(q, F.col("grams")), F.lit(k)) for k, q in queries.items()]))
        candidates = stored(held.select(F.col("doc_id").alias("id"), F.col("text_version").alias("version"), to_try.alias("rules")).where("size(rules) > 0"), "candidates")
        rows = rows.join(small_side(candidates), rows.doc_id.eqNullSafe(candidates.id) & (rows.text_version == candidates.version), "left")
    found = []
    for order, rule in enumerate(rules):
        wanted = F.array_contains("rules", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        found.append(F.when(wanted, matches(rule, order)).otherwise(F.expr(NO_SPANS)))
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", spans.alias("spans"))
