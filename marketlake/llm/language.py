"""Language identification in two steps: the family, then the language in it.

Whole texts become counts of hashed byte trigrams. One-versus-one linear support
vector machines choose the language family, and others, trained only on the
languages of that family, tell its close relatives apart. They are fitted on a
bounded sample: ``per_language`` labelled documents of each language.

Defined results: a NULL text, or one without a letter, is ``und`` with score 0.
A language outside ``FAMILIES`` is a family of its own. Without labelled rows
every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import own_columns, packed, small_batches

# Families of the languages most common on the web, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
DIMENSIONS = 4096
_PART = 1 << 20  # bytes of a text counted at a time


def has_letter(text: str) -> bool:
    """Numbers such as a half or a raised two are no letters."""
    return any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """Unit vector of square-rooted trigram counts over the whole text."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(data) - 2, _PART):
        part = data[start:start + _PART + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(20), minlength=DIMENSIONS)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear SVM for labels +1 and -1, by dual coordinate descent."""
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(y))
    squares, rng = (x * x).sum(axis=1) + 1e-9, np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / squares[i], 0), cost)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights.astype(np.float32)


class Duel:
    """One-versus-one machines among some classes; the summed margins decide."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1]), np.float32)
        for row, (a, b) in enumerate(self.pairs):
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            self.weights[row] = fit_svm(x[own], np.where(labels[own] == self.classes[a], 1.0, -1.0))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each row and a confidence from 0 to 1."""
        margins = x @ self.weights.T
        chance = 1 / (1 + np.exp(-4 * np.clip(margins, -20, 20)))
        score = np.full((len(x), len(self.classes)), 1.0 if not self.pairs else 0.0)
        for column, (a, b) in enumerate(self.pairs):
            score[:, a] += chance[:, column] / (len(self.classes) - 1)
            score[:, b] += (1 - chance[:, column]) / (len(self.classes) - 1)
        best = score.argmax(axis=1)
        return np.array(self.classes, object)[best], score[np.arange(len(x)), best]


class LanguageModel:
    """Predicts a language from features, family first."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([_FAMILY.get(code, code) for code in languages], object)
        self.family = Duel(x, families)
        self.within = {f: Duel(x[families == f], languages[families == f]) for f in set(families)}

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, sure = self.family.decide(x)
        languages = np.empty(len(x), object)
        for family in set(families):
            own = families == family
            languages[own], inner = self.within[family].decide(x[own])
            sure[own] *= inner
        return languages, sure


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_languages(docs: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """A model from the labelled documents outside the held-out third."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                         & ~held_out(F.col("doc_id")))
              .select("lang", "text", "doc_id").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_language))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[[has_letter(text) for text in batch["text"]]]
            yield pd.DataFrame({"lang": own["lang"],
                                "x": [features(text).tobytes() for text in own["text"]]})

    rows = sample.mapInPandas(count, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), DIMENSIONS)
    return LanguageModel(x, rows["lang"].to_numpy(object))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; only the text is looked at."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0})
        known = [i for i, text in enumerate(texts) if model and text and has_letter(text)]
        for start in range(0, len(known), 512):
            part = known[start:start + 512]
            languages, sure = model.predict(np.array([features(texts.iloc[i]) for i in part]))
            out.loc[part, "lang_pred"], out.loc[part, "score"] = languages, sure.astype(float)
        return out

    return packed(docs, predict("text").alias("found")).select(
        *own_columns(docs, "lang_pred", "score"), "found.*")
