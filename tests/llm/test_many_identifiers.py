"""Texts with very many identifiers keep every span in its place."""

import re

from cadence.llm import personal_data as found_by
from cadence.llm.personal_data import personal_data


def test_spans_of_long_texts_equal_those_of_a_plain_search(spark):
    # Made-up addresses.
    texts = ["é ".join(f"u{i}@mail.org 10.0.{i % 256}.7" for i in range(n)) for n in (1, 255, 256, 257, 600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    for i, text in enumerate(texts):
        emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"u\d+@mail\.org", text)]
        addresses = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"10\.0\.\d+\.7", text)]
        assert found[i] == ",".join(emails + addresses)


def test_texts_without_any_identifier_are_not_searched(spark, monkeypatch):
    unusable = "("  # fails as soon as a text is searched for it
    monkeypatch.setattr(found_by, "PATTERNS", dict.fromkeys(found_by.PATTERNS, unusable))
    monkeypatch.setattr(found_by, "IDENTIFIER", unusable)
    docs = spark.createDataFrame([(1, "Nothing to be found here. " * 9), (2, ""), (3, None)], "doc_id long, text string")
    assert [r.spans for r in personal_data(docs).collect()] == [""] * 3
