"""Secrets in documents: a trigram index picks the texts that each rule could match, then the rule itself is run there.

Every rule is a regular expression.  From each expression follow strings that
any match must contain; their trigrams form a Boolean query.  The index lists
for each such trigram the documents that hold it.  A document is checked with a
rule only if it is on the lists that the rule's query asks for.  Rules without
a certain trigram, such as a run of hexadecimal digits, check every document.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as kinds
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import bind
from tessera.sources.tables import read_table


class Rule(NamedTuple):
    """``secret`` is the group that holds the secret itself, which must have ``least`` characters."""

    kind: str
    pattern: str
    secret: int = 0
    least: int = 0


#: The first three are always reported; the others add the forms of well-known services.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
)
#: More alternatives than this are not followed up; the rule then just asks for fewer trigrams.
MOST_ALTERNATIVES = 64


def strings(kind, value) -> set[str] | None:
    """All strings, in lower case, that a part of an expression can match; None if there are too many."""
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is kinds.SUBPATTERN:
        return joined([strings(*part) for part in value[-1]])
    if kind is kinds.BRANCH:
        options = [joined([strings(*part) for part in branch]) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is kinds.MAX_REPEAT and value[1] <= 8:
        one = joined([strings(*part) for part in value[2]])
        powers = [joined([one] * n) for n in range(value[0], value[1] + 1)]
        return None if None in powers else set().union(*powers)
    return None


def joined(parts: list[set[str] | None]) -> set[str] | None:
    found = {""}
    for part in parts:
        if part is None or len(found) * len(part) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a text must hold, in lower case, for the pattern to match: of each set in the list, all trigrams of one member."""
    runs, run = [], {""}
    for part in _parser.parse(pattern):
        longer = joined([run, strings(*part)])
        if longer is None:
            runs.append(run)
            run = strings(*part) or {""}
        else:
            run = longer
    asked = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in r} for r in [*runs, run]]
    return [{a for a in r if not any(b < a for b in r)} for r in asked if frozenset() not in r]


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, doc_id) for each of the given trigrams that a text holds, in either case."""
    text = F.lower("text")
    held = bind(text, lambda t: F.array(*(F.when(F.contains(t, F.lit(g)), F.lit(g)) for g in trigrams)))
    return docs.select("doc_id", F.explode(F.array_compact(held)).alias("trigram")).select("trigram", "doc_id")


def candidates(postings: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """(doc_id, kinds): the documents that stand on all lists a rule asks for, with those rules; one row per id."""
    lists = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def met(query: list[set[frozenset[str]]]) -> Column:
        every = [[reduce(and_, (F.array_contains("held", g) for g in sorted(grams))) for grams in sorted(run, key=sorted)] for run in query]
        return reduce(and_, (reduce(or_, options) for options in every))

    found = F.array_compact(F.array(*(F.when(met(q), F.lit(kind)) for kind, q in queries.items())))
    return lists.select("doc_id", found.alias("kinds")).where(F.size("kinds") > 0)


def findings(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap, with their place in code points."""
    pattern = F.lit(rule.pattern)
    gaps, matches, secrets = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.secret))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,secret:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), stop.alias("stop"), (stop - F.length(part["secret"])).alias("secret"))
        keep = F.length(part["secret"]) >= rule.least
        return F.struct(stop.alias("end"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    parts = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"), secrets.alias("secret"))
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), step)["spans"]
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)


def with_findings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(row, findings): each row of ``docs`` as a struct beside its secrets, ordered by start and rule.

    A finding has start, stop and secret (where the secret itself starts), in
    code points, stop excluded.  A NULL text has no findings.  Rows that share
    an id, or have none, are each checked for what any of them may hold.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for query in queries.values() for run in query for a in run for g in a})
    rows = docs.select(F.struct("*").alias("row"))
    found = candidates(trigram_postings(docs, trigrams), queries).withColumnRenamed("doc_id", "id")
    picked = rows.join(found.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    text = F.coalesce("row.text", F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,secret:int>>")
    spans = [
        findings(text, r, k) if r.kind not in queries else F.when(F.array_contains("kinds", r.kind), findings(text, r, k)).otherwise(none)
        for k, r in enumerate(rules)
    ]
    return picked.select("row", F.sort_array(F.concat(*spans)).alias("findings"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    text = F.col("row.text")

    def step(state: Column, f: Column) -> Column:
        begin = F.greatest(state["end"], f["secret"])
        longer = F.concat(state["text"], F.substring(text, state["end"] + 1, begin - state["end"]), F.lit(mark))
        return F.struct(
            F.greatest(state["end"], f["stop"]).alias("end"), F.when(f["stop"] > begin, longer).otherwise(state["text"]).alias("text")
        )

    last = F.aggregate("findings", F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), step)
    cleaned = bind(last, lambda s: F.concat(s["text"], F.substring(text, s["end"] + 1, F.length(text))))
    found = with_findings(docs, rules)
    return found.select(F.col("row").withField("text", F.when(F.size("findings") > 0, cleaned).otherwise(text)).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of secrets of each base rule, a digest of their places, and all places as text."""
    found = with_findings(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_RULES))

    def places(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    def number(rank: int) -> Column:
        return F.size(F.filter("findings", lambda f: f["rank"] == rank)).cast("long")

    return found.select(
        "row.doc_id",
        *(number(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )
