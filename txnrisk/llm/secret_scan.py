"""Find passwords, keys and tokens in texts, with SQL functions only.

A rule's regular expression is only run over texts that can match it. Its mandatory trigrams are
derived from the expression; an inverted index lists the documents that hold each of them, and
intersecting the lists leaves the candidates. A rule without mandatory trigrams reads every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import document_key


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: What follows the first line of a private key: all up to the line that ends it, or, where that line
#: is cut off, header fields, long runs of base64 and lines that hold nothing else.
KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-{5,}END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"""|(?:[\s>#*+|]*+[A-Za-z0-9+/=\\"',]{40,}+|[^\S\n]*+\n(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n]*+"""
    r"|[^\S\n]*+\n[\s>#*+|]*+[A-Za-z0-9+/=]++(?![^\S\n]*+\S))*+)"
)

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----" + KEY_BODY),
)

#: Strings that a part of an expression may stand for, before they are no longer listed.
MOST_STRINGS = 64


def mandatory_trigrams(pattern: str) -> list[set[frozenset[str]]]:
    """What every match of ``pattern`` holds, in lower case: of each set, all trigrams of one member.

    An empty list means that the expression has no mandatory trigrams.
    """
    clauses: list[set[frozenset[str]]] = []
    run = {""}

    def close() -> None:
        nonlocal run
        found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(found):
            clauses.append({a for a in found if not any(b < a for b in found)})
        run = {""}

    def strings(op, arg) -> set[str] | None:
        """All texts that a part matches, or None if they are too many to list."""
        if op is ops.LITERAL:
            return {chr(arg).lower()}
        if op is ops.IN:
            parts = [strings(*x) for x in arg]
            return None if None in parts else set().union(*parts)
        if op is ops.BRANCH:
            parts = [sequence(x) for x in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is ops.SUBPATTERN:
            return sequence(arg[3])
        if op is ops.MAX_REPEAT and arg[1] <= 8:
            part = sequence(arg[2])
            return None if part is None else {"".join(x) for n in range(arg[0], arg[1] + 1) for x in product(part, repeat=n)}
        return None

    def sequence(parts) -> set[str] | None:
        found = {""}
        for op, arg in parts:
            more = strings(op, arg)
            if more is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    for op, arg in parser.parse(pattern):
        more = strings(op, arg)
        if more is None:
            close()
        else:
            if len(run) * len(more) > MOST_STRINGS:
                close()
            run = {a + b for a in run for b in more}
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index for ``trigrams``: a row (``trigram``, ``key``) for each document that holds one."""
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Documents (``key``, ``text``) that can match rules, with these rules' ``kinds``."""
    needs = [
        (rule.kind, len(clauses), c, a, len(trigrams), t)
        for rule in rules
        for clauses in [mandatory_trigrams(rule.pattern)]
        for c, clause in enumerate(clauses)
        for a, trigrams in enumerate(sorted(clause, key=sorted))
        for t in sorted(trigrams)
    ]
    query = docs.sparkSession.createDataFrame(needs, "kind string, clauses int, clause int, member int, trigrams int, trigram string")
    postings = trigram_postings(docs, sorted({n[-1] for n in needs}))
    members = postings.join(F.broadcast(query), "trigram").groupBy("key", "kind", "clauses", "clause", "member", "trigrams").agg(F.count_distinct("trigram").alias("held"))
    whole = members.filter("held = trigrams").groupBy("key", "kind", "clauses").agg(F.count_distinct("clause").alias("met")).filter("met = clauses")
    return whole.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """The rule's spans in ``text``, in order: ``start`` and ``end`` in characters, end exclusive."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,number:int,end:int,kind:string>>) as found)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, empty, add, lambda done: done["found"]))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All secrets of documents (``doc_id``, ``text``): a row (``key``, ``doc_id``, ``secrets``) for each.

    ``secrets`` lists ``start``, ``number`` (the rule's), ``end`` and ``kind`` by start, then rule.
    Spans of one rule don't overlap; those of several may. Null and empty texts have none. ``key``
    is a hash of id and text, by which the result can be joined: equal rows have equal keys.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", document_key())
    indexed = [r for r in rules if mandatory_trigrams(r.pattern)]
    none = F.expr("cast(array() as array<struct<start:int,number:int,end:int,kind:string>>)")

    def spans(of: Sequence[Rule], wanted=lambda rule: F.lit(True)) -> Column:
        each = [F.coalesce(F.when(wanted(r), rule_spans(F.col("text"), r, rules.index(r))), none) for r in of]
        return F.concat(none, *each)

    verified = docs.join(candidates(docs, indexed), "key").select("key", spans(indexed, lambda r: F.array_contains("kinds", r.kind)).alias("_indexed"))
    verified = verified.filter(F.size("_indexed") > 0).groupBy("key").agg(F.first("_indexed").alias("_indexed"))
    scanned = docs.select("key", "doc_id", spans([r for r in rules if r not in indexed]).alias("_scanned"))
    found = scanned.join(verified, "key", "left")
    return found.select("key", "doc_id", F.array_sort(F.concat("_scanned", F.coalesce("_indexed", none))).alias("secrets"))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """The documents (``doc_id``, ``text``, ...) with every secret replaced by ``mark``.

    Spans that overlap or touch become one mark; all other text and all columns stay, but
    ``n_chars``, if there, follows the text.
    """
    columns = docs.columns
    found = find_secrets(docs, rules).filter(F.size("secrets") > 0).groupBy("key").agg(F.first("secrets").alias("_secrets"))
    joined = docs.withColumn("_key", document_key()).join(found.withColumnRenamed("key", "_key"), "_key", "left")

    def hide(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        text = F.when(span["start"] > done["at"], F.concat(done["text"], gap, F.lit(mark))).when(done["at"] == 0, F.lit(mark)).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    hidden = F.aggregate("_secrets", start, hide, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    result = joined.withColumn("text", F.coalesce(hidden, "text"))
    if "n_chars" in columns:
        result = result.withColumn("n_chars", F.when(F.col("_secrets").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return result.select(*columns)
