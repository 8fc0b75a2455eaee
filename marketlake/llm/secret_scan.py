"""Secrets in texts: a trigram index narrows the texts that each rule searches.

Every rule's pattern is turned into a Boolean query of trigrams that any match
must contain. The index lists, for each trigram of these queries, the documents that
hold it. Its lists are intersected and united document by document, so a trigram that
a third of all documents hold is never gathered in one place. Only the documents that
satisfy a rule's query are searched with its pattern; a rule whose pattern promises no
trigram searches every document.

Defined results: a NULL text counts as empty and has no secrets, repeated rows each get
theirs, an empty table gives an empty one. A column ``secrets`` of the input is replaced.
Spans are in code points, the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import own_columns, packed, stored
from marketlake.llm.spans import find_spans, labelled


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``least`` is the least length of ``group`` in a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of access tokens and keys.
MORE_RULES = (
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> tuple | str | None:
    """What any match contains: a trigram, ("and" | "or", queries), or None.

    None promises nothing. Trigrams are in lower case, for texts in lower case.
    """
    def both(parts: list) -> tuple | str | None:
        parts = list(dict.fromkeys(part for part in parts if part is not None))
        return parts[0] if len(parts) == 1 else ("and", *parts) if parts else None

    def of(items) -> tuple | str | None:
        found, run = [], ""
        for kind, value in [*items, (None, None)]:
            if kind is kinds.LITERAL:
                run += chr(value).lower()
                continue
            found += [run[i:i + 3] for i in range(len(run) - 2)]
            run = ""
            if kind is kinds.SUBPATTERN:
                found.append(of(value[3]))
            elif kind is kinds.BRANCH:
                choices = [of(choice) for choice in value[1]]
                found.append(None if None in choices else ("or", *choices))
            elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT) and value[0]:
                found.append(of(value[2]))
        return both(found)

    return of(parser.parse(pattern))


def _trigrams(query: tuple | str | None) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1:]))
    return {query} if query else set()


def postings(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The inverted index: ``gram`` and ``key`` of each document that holds it."""
    grams = sorted(set().union(*(_trigrams(trigram_query(rule.pattern)) for rule in rules)))
    low = F.lower("text")
    held = F.array(*[F.when(F.contains(low, F.lit(gram)), F.lit(gram)) for gram in grams]).cast("array<string>")
    return docs.select(_key(), F.explode(F.array_compact(held)).alias("gram"))


def _key() -> Column:
    """Tells documents apart; should two share it, both are searched for what either promises."""
    return F.xxhash64("doc_id", "text").alias("key")


def _satisfied(query: tuple | str) -> Column:
    if isinstance(query, str):
        return F.array_contains("grams", query)
    return reduce(lambda a, b: a & b if query[0] == "and" else a | b, map(_satisfied, query[1:]))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and ``rules``, the numbers of the rules whose trigram queries it satisfies."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    numbers = F.array(*[F.when(_satisfied(query), F.lit(number)) for number, query in enumerate(queries)
                        if query is not None]).cast("array<int>")
    return (index.groupBy("key").agg(F.collect_set("gram").alias("grams"))
            .select("key", F.array_compact(numbers).alias("rules")).where(F.size("rules") > 0))


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda span: F.length(span["value"]) >= least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``: start, order, end, kind and value, by start, then rule."""
    index = stored(postings(docs, rules), "trigrams")
    rows = packed(docs, F.coalesce("text", F.lit("")).alias("text"), _key())
    found = []
    for order, rule in enumerate(rules):
        spans = labelled(_long_enough(find_spans(F.col("text"), rule.pattern, rule.group), rule.least),
                         rule.kind, order)
        promised = trigram_query(rule.pattern) is not None
        found.append(F.when(F.array_contains("rules", order), spans).otherwise(spans_none()) if promised else spans)
    return (rows.join(candidates(index, rules), "key", "left")
            .select(*own_columns(docs, "secrets"), F.array_sort(F.concat(*found)).alias("secrets")))


def spans_none() -> Column:
    """An empty array of labelled spans."""
    return F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
