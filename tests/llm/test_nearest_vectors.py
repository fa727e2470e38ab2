"""The nearest vectors of each query against a comparison with all of them."""

import numpy as np

from soundfield.llm import neighbours


def test_many_copies_ties_and_split_branches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 4_000)
    rng = np.random.default_rng(5)
    x = rng.integers(-9, 10, size=(2400, 8)).astype(float)
    x[rng.permutation(2400)[:800]] = x[7]
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = neighbours.nearest_embeddings(spark, str(tmp_path)).toPandas().sort_values(["query_id", "rank"])
    assert found.columns.tolist() == ["query_id", "rank", "vec_id", "score"] and len(found) == 120 * 20
    hits = same = 0
    for query, own in found.groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        best = np.argsort(-scores, kind="stable")[:20]
        assert own["rank"].tolist() == list(range(1, 21)) and own["score"].tolist() == scores[own["vec_id"]].tolist()
        assert own[["score", "vec_id"]].apply(lambda r: (-r["score"], r["vec_id"]), axis=1).is_monotonic_increasing
        hits += len(set(best) & set(own["vec_id"]))
        same += scores[best[-1]] == scores[7] and best.tolist() == own["vec_id"].tolist()
    assert hits >= 0.9 * len(found) and same > 0
