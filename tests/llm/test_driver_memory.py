"""Steps that leave little in the memory of Spark's driver."""

from __future__ import annotations

import pytest

from soundfield.llm import components as C
from soundfield.llm import language


def test_language_counts_reach_the_driver_without_the_texts(spark, monkeypatch):
    kind = type(spark.range(0))
    collected, collect = [], kind.toArrow
    monkeypatch.setattr(kind, "toArrow", lambda df: collected.append(df.columns) or collect(df))
    # made-up texts
    rows = [(i, "ka lo mi" if i % 2 else "zu pe zu", "aa" if i % 2 else "bb") for i in range(40)] + [(40, "12", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = language.identify_languages(docs, docs.select("doc_id", "lang")).select("doc.doc_id", "lang_pred").collect()
    assert {r[0]: r[1] for r in found} == {i: lang if i < 40 else "und" for i, _, lang in rows}
    assert collected and not any("text" in columns for columns in collected)


@pytest.mark.parametrize("few", [0, 1000])
def test_few_links_are_joined_without_rounds(spark, monkeypatch, few):
    stored, store = [], C.store
    monkeypatch.setattr(C, "FEW_LINKS", few)
    monkeypatch.setattr(C, "store", lambda df, name: stored.append(name) or store(df, name))
    # two chains whose links are spread over tasks
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 29], "node long, root long").repartition(7)
    found = {r[0]: r[1] for r in C.components(links).collect()}
    assert found == {i: 0 if i < 30 else 30 for i in range(61) if i not in (0, 30)}
    assert (len(stored) == 2) == (few > 0)
