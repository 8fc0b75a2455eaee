"""Documents whose other columns are named like those the operators work with."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, language, mixing, near_dedup, pii, secret_scan

NAMES = ("_id _key _found id key digest doc position epoch order whole chunk start n size rows slots "
         "lang_pred score found sanitised secrets postings rules grams node kept salt rank content").split()


@pytest.mark.parametrize("operator,added", [
    (mixing.mix_sources, {"position", "epoch"}),
    (mixing.in_mixed_order, set()),
    (lambda docs: language.identify_languages(docs, language.fit_languages(docs)), {"lang_pred", "score"}),
    (exact_dedup.drop_exact_duplicates, set()),
    (near_dedup.drop_near_duplicates, set()),
    (secret_scan.find_secrets, {"secrets"}),
    (lambda docs: pii.sanitise(docs, pii.find_personal_data(docs)), {"sanitised"}),
])
def test_other_columns_are_kept(spark, operator, added):
    docs = spark.createDataFrame(
        [(1, "the cat sat on the mat", "en", "a"), (2, "der Hund bellt", "de", None), (3, None, None, "a")],
        "doc_id long, text string, lang string, source string").select(
            "*", *[F.lit(f"own {name}").alias(name) for name in NAMES])
    found = operator(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = found.collect()
    assert {row.doc_id for row in rows} == {1, 2, 3}
    for name in set(NAMES) - added:
        assert {row[name] for row in rows} == {f"own {name}"}
