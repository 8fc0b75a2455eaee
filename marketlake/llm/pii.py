"""Personal data in texts, with the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Other words
can reveal them even when they are masked. How strongly a word does is estimated
from the whole corpus: with P(e) the share of documents that hold an entity and
P(e | w) the share among the documents that hold the word, the word reveals the
part 1 - log P(e | w) / log P(e) of the entity's information. Words above
``generalise`` are to be reduced to their first letter, those above ``remove`` to
be deleted, wherever they stand, also in texts without the entity. Only words that
share two different texts with the entity count, so one text and its copies prove
nothing. A word is a run of letters of any length; the parts of an e-mail address
are no words. A word of one letter cannot be generalised and is removed.

A NULL text counts as empty; rows repeated with the same id and text get the same
spans. Spans are in code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import own_columns, packed, stored, text_key
from marketlake.llm.spans import find_spans, labelled

# A match may start where the one before ended (\G) or where no such character precedes.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"\p{L}[\p{L}\p{M}]*+"
_PIECE = r"(?s).{1,1000}[\p{L}\p{M}]*+"  # of a long text, ending where a word ends
_COMMON = 10_000  # a word in more than one of so many documents is common


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 1, F.substring(backwards, i, F.lit(1)))
        .otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def _entities(text: Column) -> Column:
    """All entities of a text, by kind and start."""
    def card(span: Column) -> Column:
        digits = _digits(span["value"])
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)

    return F.concat(
        labelled(find_spans(text, EMAIL), "email", 0),
        labelled(F.filter(find_spans(text, IP), lambda s: s["value"].rlike(
            rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")), "ip", 1),
        labelled(F.filter(find_spans(text, CARD), card), "card", 2),
        labelled(F.filter(find_spans(text, PHONE), lambda s: F.length(
            _digits(s["value"])).between(9, 15)), "phone", 3))


def _name(entity: Column) -> Column:
    """The same for every spelling of an entity."""
    return F.concat_ws(":", entity["kind"], F.when(entity["kind"] == "email", F.lower(entity["value"]))
                       .otherwise(_digits(entity["value"])))


def _prose(text: Column) -> Column:
    """The text with blanks in place of its e-mail addresses, as long as before."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def blank(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(
            before, F.repeat(F.lit(" "), span["end"] - span["start"]))).alias("parts"))

    return F.when(text.contains("@"), F.aggregate(
        find_spans(text, EMAIL), start, blank, lambda done: F.concat(
            F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def _words(text: Column) -> Column:
    """The different words of a text."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(_prose(text), F.lit(_WORD), F.lit(0)), F.lower))


def _revealing_words(scanned: DataFrame, holding: DataFrame, total: int, generalise: float,
                     remove: float) -> DataFrame:
    """word, action for the words that reveal any entity above the thresholds."""
    named = scanned.select("key", "words", F.explode(F.array_distinct(
        F.transform("entities", _name))).alias("entity"))
    # An entity of a single text shares no two texts with any word.
    repeated = (named.groupBy("entity", "key").count().groupBy("entity")
                .agg(F.sum("count").alias("mentions"), F.count(F.lit(1)).alias("texts"))
                .where("texts > 1").drop("texts"))
    shared = (named.join(repeated, "entity")
              .select("entity", "mentions", "key", F.explode("words").alias("word"))
              .groupBy("entity", "mentions", "word", "key").count()
              .groupBy("entity", "mentions", "word")
              .agg(F.sum("count").alias("together"), F.count(F.lit(1)).alias("texts")).where("texts > 1"))
    share = F.least(F.col("mentions") / total, F.lit(1 - 1 / total))
    revealed = 1 - F.log(F.col("together") / F.col("holding")) / F.log(share)
    return (shared.join(holding, "word").groupBy("word").agg(F.max(revealed).alias("revealed"))
            .where(F.col("revealed") >= generalise)
            .select("word", F.when((F.col("revealed") >= remove) | (F.length("word") == 1), "remove")
                    .otherwise("generalise").alias("action")))


def _occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, key, word, start, end of every word in every text."""
    pieces = docs.select("doc_id", text_key().alias("key"), F.explode(find_spans(
        _prose(F.coalesce("text", F.lit(""))), _PIECE)).alias("piece"))
    return (pieces.select("doc_id", "key", F.col("piece.start").alias("at"),
                          F.explode(find_spans(F.col("piece.value"), _WORD)).alias("w"))
            .select("doc_id", "key", F.lower("w.value").alias("word"),
                    (F.col("at") + F.col("w.start")).alias("start"),
                    (F.col("at") + F.col("w.end")).alias("end")))


def find_personal_data(docs: DataFrame, generalise: float = 0.9, remove: float = 0.97) -> DataFrame:
    """One row per document: doc_id, key and ``found``.

    ``found`` holds start, order, end, kind, value by kind and start. The value of
    a span of kind ``term`` is what to do with the word.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", "text", text_key().alias("key"), _entities(text).alias("entities"))
    scanned = stored(scanned.select("doc_id", "key", "entities", F.when(
        F.size("entities") > 0, _words(text)).alias("words")), "entities")
    holding = stored(docs.select(F.explode(_words(text)).alias("word"))
                     .groupBy("word").agg(F.count(F.lit(1)).alias("holding")), "words")
    total = max(scanned.count(), 2)
    revealing = stored(_revealing_words(scanned, holding, total, generalise, remove), "revealing")
    # Most words of a text are common ones that reveal nothing; they need not be moved to be joined.
    common = (holding.where(F.col("holding") > total / _COMMON).select("word")
              .join(revealing, "word", "left_anti"))
    term = F.struct("start", F.lit(4).alias("order"), "end", F.lit("term").alias("kind"),
                    F.col("action").alias("value"))
    # Few texts hold a revealing word; only in those is the place of every word looked up.
    holders = (docs.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), F.explode(_words(text)).alias("word"))
               .join(F.broadcast(common), "word", "left_anti").join(revealing, "word", "left_semi")
               .select("_id", "_key").distinct())
    told = docs.select("doc_id", "text").join(
        holders, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left_semi")
    terms = (_occurrences(told).join(revealing, "word").groupBy("doc_id", "key")
             .agg(F.sort_array(F.collect_set(term)).alias("terms"))
             .toDF("_id", "_key", "terms"))
    return (scanned.join(terms, scanned["doc_id"].eqNullSafe(F.col("_id"))
                         & (scanned["key"] == F.col("_key")), "left")
            .select("doc_id", "key", F.concat("entities", F.coalesce(
                "terms", F.slice("entities", 1, 0))).alias("found")))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with ``sanitised``: entities named by kind, revealing words cut or removed."""
    spans = found.dropDuplicates(["doc_id", "key"]).toDF("_id", "_key", "_found")
    text = F.coalesce("text", F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        new = (F.when(span["kind"] != "term", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
               .when(span["value"] == "remove", "")
               .otherwise(F.concat(F.substring(text, span["start"] + 1, F.lit(1)), F.lit("."))))
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(done["parts"], F.array(before, new)).alias("parts")))

    clean = F.aggregate(F.array_sort("_found"), start, replace, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    rows = packed(docs, F.col("doc_id"), text_key().alias("key"), "text")
    return (rows.join(spans, rows["doc_id"].eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
            .select(*own_columns(docs, "sanitised"), clean.alias("sanitised")))
