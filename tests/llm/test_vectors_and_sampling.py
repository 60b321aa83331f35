"""Vector groups, source mixing, sharding and Huffman codes on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.cover_tree import cover_tree, distances, near_rows
from ledgerline.llm.huffman import Codebook, code_lengths
from ledgerline.llm.mixing import mix_documents, mix_plan
from ledgerline.llm.near_vectors import near_vector_groups
from ledgerline.llm.sharding import even_layout, shard_plan

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 8))
    vectors = np.concatenate([centres, centres + random.normal(size=(20, 8)) * 0.2, centres[:3] * 4])
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(units))
    for _ in group:
        group = np.array([min([group[k], *group[near[k]]]) for k in range(len(group))])
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)]
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8), (None, [1.0] * 8)]
    found = near_vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == {
        **{k: (int(near[k].sum()), int(group[k])) for k in range(len(group))},
        **{k: (0, k) for k, _ in odd}}
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def _brute_force(rows: list[tuple[int, np.ndarray]]) -> list[tuple[int, int, int]]:
    units = np.array([x for _, x in rows])
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    least = np.array([k for k, _ in rows])
    for _ in rows:
        least = np.where(near, least, least.max()).min(axis=1)
    return sorted((k, int(near[at].sum()) - 1, int(least[at])) for at, (k, _) in enumerate(rows))


@pytest.mark.parametrize("block_values", [40, 400, 1 << 19])
def test_vectors_that_repeat_an_id_stay_apart_in_any_blocks(spark, block_values):
    random = np.random.default_rng(3)
    centres = np.repeat(random.normal(size=(12, 6)), 12, axis=0)
    vectors = centres + random.normal(size=centres.shape) * 0.15
    rows = [(int(k), x) for k, x in zip(random.integers(0, 90, len(vectors)), vectors, strict=True)]
    found = near_vector_groups(spark.createDataFrame([(k, x.tolist()) for k, x in rows], "vec_id long, embedding array<double>"),
                               block_values=block_values)
    assert sorted((x.vec_id, x.n_links, x.component_id) for x in found.collect()) == _brute_force(rows)


@pytest.mark.parametrize("spread, deep", [(0.02, 3), (0.1, 3), (10.0, 2)])
def test_cover_trees_leave_out_far_pairs_only(spread, deep):
    random = np.random.default_rng(2)
    areas = np.repeat(random.normal(size=(8, 48)), 20, axis=0)
    vectors = np.repeat(areas + random.normal(size=areas.shape) * 0.4, 10, axis=0)
    vectors += random.normal(size=vectors.shape) * spread
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree, reach = cover_tree(vectors, 0.3), np.sqrt(0.1)
    assert tree.depth() >= deep
    compared = np.zeros((len(vectors), len(vectors)), dtype=np.int64)
    for near, far in near_rows(tree, tree, reach):
        compared[np.ix_(near, far)] += 1
    assert compared.max() == 1 and compared[vectors @ vectors.T >= 0.95].all()
    assert compared.mean() < 1 / 8, "no more than the pairs inside the eight areas"
    waiting = [tree]
    while waiting:
        node = waiting.pop()
        assert distances(vectors[node.rows], node.centre).max() <= node.radius + 1e-7
        assert all(child.radius <= node.radius / 2 + 1e-7 for child in node.children)
        waiting.extend(node.children)


def test_mix_meets_targets(spark):
    random = np.random.default_rng(7)
    rows = [(k, " ".join(["w"] * int(random.integers(0, 40))), None, source, 0)
            for k, source in enumerate(random.choice(["a", "b", "c", "d"], 2000, p=[0.7, 0.1, 0.1, 0.1]))]
    rows += [(3000, None, None, None, 0), (3001, "x y", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mix_plan(docs)
    assert sorted(plan.collect(), key=str) == sorted(mix_plan(docs).collect(), key=str)
    for row in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"),
                                          F.max("source_size").alias("size"), F.max("copies").alias("most")).collect():
        assert row.target <= 2 * row.size and row.most <= 2
        assert abs(row.taken - row.target) <= 80
    total = plan.agg(F.sum("size")).first()[0]
    targets = plan.groupBy("source").agg(F.max("target").alias("t")).agg(F.sum("t")).first()[0]
    assert targets == pytest.approx(1.5 * total)
    assert mix_documents(docs).count() == plan.agg(F.sum("copies")).first()[0]
    assert mix_plan(docs.limit(0)).count() == 0


def test_small_sources_with_long_texts_come_near_their_targets(spark):
    random = np.random.default_rng(1)
    rows = [(10_000 * n + k, " ".join(["w"] * int(size)), None, f"s{n}", 0)
            for n, texts in enumerate([3000, 50, 50, 50]) for k, size in enumerate(random.pareto(0.9, texts).clip(0, 150) * 20)]
    plan = mix_plan(spark.createDataFrame(rows, DOCS)).collect()
    for source in ("s0", "s1", "s2", "s3"):
        own = sorted((row for row in plan if row.source == source), key=lambda row: row.size)
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, rel=0.05)
        expected = own[0].target / own[0].source_size
        # Whatever the offset, copies up to any text differ by less than one from those expected.
        assert all(abs(sum(row.copies for row in own if row.size <= size) - expected * sum(row.size <= size for row in own)) < 1
                   for size in {row.size for row in own})


def test_shards_are_gapless_and_only_the_new_one_gains(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, "é").alias("text"))
    plan = shard_plan(docs, even_layout(2, 3, 4))
    assert plan.where("grown_shard not in (shard, 24)").count() == 0
    shards = plan.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"),
                                       F.max("slot").alias("last")).collect()
    assert len(shards) == 24 and all(x.n == x.d == x.last + 1 for x in shards)
    assert {x.size for x in plan.select("size").distinct().collect()} == {8, 10}


@pytest.mark.parametrize("symbols", [1, 2, 3, 5000])
def test_huffman_round_trip(symbols):
    ids = np.minimum(np.random.default_rng(1).geometric(0.001, 20_000), symbols) - 1
    lengths = code_lengths(np.bincount(ids, minlength=6000))
    assert lengths.max() <= 16 and (2.0 ** -lengths[lengths > 0]).sum() <= 1
    book = Codebook(lengths)
    assert (book.decode(*book.encode(ids), len(ids)) == ids).all()
