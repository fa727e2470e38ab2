"""Text operators on small made-up corpora, against brute force, exact round trips and held-out rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from soundfield.llm import archives, chat_format, fingerprints, hashing, language, mixing, near_duplicates, neighbours, packing, quality, repeated_passages

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, syllables: str = "ka lo mi ren tu sa vor el") -> str:
    """Invented words, so that no text is anyone's."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


def corpus() -> list[tuple]:
    long = prose(1, 400)
    texts = {1: long, 2: long, 3: long.replace(" ka ", " KA ", 2), 4: prose(4, 30) + " " + long[300:900] + " " + prose(5, 30), 5: None, 6: "", 7: " \n\t ",
             8: "one two", 9: "One  two", 10: prose(10, 5000), 11: "é" * 150 + "a" * 450, 12: prose(12, 80), 13: "x" + long[:199], 14: "<|endoftext|>, it's 12% done...", 15: " ǆ İ'll é "}
    return [(i, t, "en" if i % 2 else None, "src", 0) for i, t in texts.items()] + [(12, texts[12], "en", "src", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def shingle_set(text: str | None) -> frozenset:
    for c in range(0x41, 0x5B):
        text = (text or "").replace(chr(c), chr(c + 32))
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_equal_brute_force(spark, docs):
    rng = random.Random(3)
    base = prose(77, 120).split()
    edited = []
    for i in range(40):  # copies edited by more and more words, some beyond the limit
        words = list(base)
        for at in rng.sample(range(120), i // 5):
            words[at] = f"edit{i}x{at}"
        edited.append((100 + i, " ".join(words), "en", "s", 0))
    rows = corpus() + edited
    sets = [(r[0], shingle_set(r[1])) for r in rows]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {(i, len(s), group[i], group[i] == i) for i, s in sets}


def test_pairs_among_many_look_alikes_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", 20_000, raising=False)
    common, rows = prose(60, 300), []
    for i in range(600):  # a common text and an own end: alike by 0.73, and by 0.77 in the first 40 pairs
        shared = prose(1000 + (i // 2 if i < 80 else i), 8, "ba du ge fi no")
        rows.append((i, f"{common} {shared} {prose(3000 + i, 46, 'ba du ge fi no')}"))
    sets = [shingle_set(t) for _, t in rows]
    alike = {(a, b) for a in range(600) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert alike == {(i + 1, i) for i in range(0, 80, 2)}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found if not r["kept"]} == alike


def assert_repeats_are_cut(docs, rows: list[tuple]) -> int:
    """Compare with brute force; returns the bytes cut."""
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for at in range(len(t) - 199):
            seen[t[at: at + 200]] = seen.get(t[at: at + 200], 0) + 1
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - 199):
            gone[at: at + 200] |= seen[t[at: at + 200]] > 1
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(t) else 0
        expected.append((i, len(t), int(gone.sum()), runs, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    found = [(r["doc"]["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_passages.without_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    return sum(x[2] for x in expected)


def test_repeated_passages_equal_brute_force(docs):
    assert assert_repeats_are_cut(docs, corpus()) > 5000


def test_a_common_line_does_not_gather_its_surroundings_in_one_task(spark, monkeypatch):
    sort_groups = repeated_passages._sort_groups

    def watched(batches):
        def small():
            for batch in batches:
                assert max(np.unique(batch["group"].to_numpy(), return_counts=True)[1], default=0) <= 50
                yield batch
        return sort_groups(small())

    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", 50)
    monkeypatch.setattr(repeated_passages, "_sort_groups", watched)
    line = prose(70, 30)[:140]
    rows = [(i, f"{prose(2000 + i, 40)} {line} {prose(4000 + i // (2 if i < 40 else 1), 40)}") for i in range(300)]
    rows += [(300 + i, rows[100 + i][1][:400]) for i in range(20)]
    assert assert_repeats_are_cut(spark.createDataFrame(rows, "doc_id long, text string"), rows) > 5000


def test_packing_keeps_every_token_once(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER, window=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_doc.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text, *_ in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(by_doc[i])) == ids * (2 if i == 12 else 1) or i == 12
    padding = 0
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 256 - end
    assert padding < 256


@pytest.mark.parametrize("lengths", [[3000] * 500, [1] * 9000, [2049] * 7 + [4095], [], list(range(1, 4096))])
def test_packing_plans_fill_windows_for_any_lengths(lengths):
    plan = packing.Plan(np.bincount(np.array(lengths, int), minlength=4096))
    filled: dict[int, list] = {}
    ranks: dict[int, int] = {}
    for length in lengths:
        rank = ranks[length] = ranks.get(length, -1) + 1
        parts = list(plan.find(length, rank))
        assert sum(p[2] for p in parts) == length
        for sequence, offset, size in parts:
            filled.setdefault(sequence, []).append((offset, size))
    for parts in filled.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(filled) == plan.sequences <= sum(lengths) / 4088 + 2


def test_fingerprints_estimate_similarity(docs):
    a, b = prose(20, 2000), prose(21, 2000)
    x = fingerprints.fingerprints(pa.array([a, a, a[: len(a) // 2] + b[: len(b) // 2], b, None, ""]))
    assert fingerprints.likeness(x[[0, 0, 4, 0]], x[[1, 3, 5, 4]]).round(1).tolist() == [1.0, 0.0, 1.0, 0.0]
    assert abs(fingerprints.likeness(x[:1], x[2:3])[0] - 1 / 3) < 0.1
    rows = sorted((i, t or "") for i, t, *_ in corpus())
    expected = []
    for at, (i, text) in enumerate(rows):
        half, after = len(text) // 2, rows[(at + 1) % len(rows)][1]
        expected.append((i, len(text), text[: len(text) - half] + after[:half]))
    assert sorted((r["doc_id"], r["n_chars"], r["edited"]) for r in fingerprints.compare_with_edits(docs).collect()) == sorted(expected)


def test_languages_and_quality_on_held_out_rows(spark):
    sounds = {"aa": "ka lo mi ren", "bb": "schu zen pfa ött"}
    rows = [(i, prose(i, 30, sounds["aa" if i % 2 else "bb"]), "aa" if i % 2 else "bb", "s", 0) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None, "s", 0), (901, "12 + 7", None, "s", 0), (902, "Ω", None, "s", 0)], SCHEMA)
    found = {r["doc"]["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, docs.where("doc_id < 100").select("doc_id", "lang")).collect()}
    assert all(found[i] == lang for i, _, lang, *_ in rows)
    assert (found[900], found[901]) == ("und", "und") and found[902] in ("aa", "bb")

    poor = [(i, " ".join(f"{w}$$$" for w in prose(i, 40).split()) if i % 3 == 0 else prose(i, 40)) for i in range(300)]
    texts = spark.createDataFrame([*poor, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(texts, labels).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300)) >= 97
    assert 0 <= scores[900] == scores[901] <= 1


def test_mixing_meets_the_targets(spark):
    sounds = {"aa": "ka lo mi ren", "bb": "schu zen pfa ött"}
    rows = [(i, prose(i, 40, sounds["aa" if i % 5 else "bb"]), "aa" if i % 5 else "bb") for i in range(500)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, words string")
    mixed = mixing.mix(docs, docs.selectExpr("doc_id", "words AS domain"), {"aa": 0.6, "bb": 0.4}).selectExpr("doc.words AS own", "words", "rate", "copies").collect()
    total = {k: sum(r["words"] * r["rate"] for r in mixed if r["own"] == k) for k in ("aa", "bb")}
    assert abs(total["aa"] / sum(total.values()) - 0.6) < 0.01
    assert len(mixed) == 501 and min(r["copies"] for r in mixed) >= 1


def test_domains_without_a_target_stay_and_those_of_target_zero_go(spark):
    sounds = ["ka lo mi ren", "schu zen pfa ött", "biq dwo fyx gju"]
    docs = spark.createDataFrame([(i, prose(i, 40, sounds[i % 3]), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, own string")
    for shares, least in (({"a": 0.6, "b": 0.4}, 1), ({"a": 0.6, "b": 0.4, "c": 0.0}, 0)):
        copies = [r["copies"] for r in mixing.mix(docs, docs.selectExpr("doc_id", "own AS domain"), shares).where("doc.own = 'c'").collect()]
        assert len(copies) == 100 and set(copies) == {least}


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for i in range(0, 3000, 20):
        scores = x @ x[i]
        scores[i] = -np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == i)
        assert [r[0] for r in own] == list(range(1, 11)) and np.allclose([r[2] for r in own], scores[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 1500 and len(found) == 1500
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few.where("vec_id = 0")).count() == 2


def test_chats_survive_the_round_trip(spark):
    # made-up turns that imitate the template, its escapes and line ends
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n", "<\\|", "<\\\\|im_end|>", "<", "", None, "<n|", "a\n<|im_start|>"]
    rows = [(c, t, role, nasty[(c + t) % 8]) for c in range(8) for t, role in enumerate(["system", "user", "assistant", "a\nb<n|<|"])] + [(None, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat_format.format_chats(chats).collect():
        own = [x for x in rows if x[0] == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(x[2] or "", x[3] or "") for x in own]
        said = [chat_format.unescape(r["transcript"][s["start"]: s["start"] + s["length"]]) for s in r["learned"]]
        assert said == [x[3] or "" for x in own if x[2] == "assistant"]


def test_archives_are_repeatable_and_whole(spark, tmp_path):
    rows = [(i, f"http://example.com/{i} x\n", f"<p>{i % 40}</p>" * (i % 7)) for i in range(300)] + [(300, None, None), (299, None, "<p>19</p>" * 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = [archives.write_archives(pages.repartition(n), f"file://{tmp_path}/{n}", file_bytes=4000).orderBy("name").collect() for n in (1, 5)]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 2
    assert sorted(os.listdir(tmp_path / "1")) == [m["name"] for m in manifests[0]]
    found = archives.read_archives(spark.createDataFrame(manifests[0]), f"file://{tmp_path}/1").collect()
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", -1))
    assert len(found) == len(rows)
    digest = {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(): (len(h.encode()), i) for h, i in last.items()}
    for r in found:
        size, response = digest[r["payload_digest"]]
        assert r["payload_bytes"] == size and r["refers_to"] == (None if r["record_type"] == "response" else response)
    assert sorted(r["page_id"] for r in found if r["record_type"] == "response") == sorted(last.values())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = docs.selectExpr("doc_id", "lang", "lang AS domain", "1 AS quality")
    for found in (near_duplicates.near_duplicate_groups(docs), repeated_passages.without_repeats(docs), packing.pack(docs, TOKENIZER), fingerprints.compare_with_edits(docs),
                  language.identify_languages(docs, labels), quality.score_quality(docs, labels), mixing.mix(docs, labels.select("doc_id", "domain"), {"en": 1.0}),
                  neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), docs.selectExpr("doc_id AS vec_id")),
                  chat_format.format_chats(docs.selectExpr("doc_id AS conv_id", "doc_id AS turn", "text AS role", "text"))):
        assert found.collect() == []


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, docs):
    clean = {8, 10, 12, 14}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, "")
        assert docs.dtypes == before.dtypes, name
        docs = spark.createDataFrame(docs.collect(), before.schema)
        assert clean <= {r["doc_id"] for r in docs.collect()}, name
    assert docs.where("doc_id IN (2, 3, 5, 6, 7, 9)").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_texts_that_share_an_id_are_all_kept(spark):
    texts = [(1, prose(80, 50)), (1, prose(81, 50)), (1, prose(81, 50)), (2, prose(82, 50)), (3, prose(80, 50))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept)) == sorted({*texts[:4]})


def test_shingles_of_long_and_odd_texts():
    texts = [t for _, t, *_ in corpus()]
    sizes = np.concatenate([np.bincount(hashing.shingles(b)[1], minlength=b.docs) for b in hashing.blocks(pa.array(texts), 2000)])
    assert sizes.tolist() == [len(shingle_set(t)) for t in texts]
