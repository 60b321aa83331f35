"""Dataset manifests, against a plain computation of the hash trees."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm.hash_tree import FANOUT, levels_above, node_places, tree_size
from ledgerline.llm.manifest import verify_copy

DOCS = "doc_id long, source string, lang string, n_chars long, text string, found_text string, tree int, total string"


def plain_hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return plain_hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([plain_hash(*levels[-1][k:k + FANOUT]) for k in range(0, len(levels[-1]), FANOUT)])
    return levels


def plain_proofs(rows):
    by_source = defaultdict(list)
    for key, source, lang, size, text, found, *_ in rows:
        others = (key, source, lang, size)
        by_source[source].append((key is None, key, plain_leaf(*others, text), plain_leaf(*others, found)))
    sources = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: plain_levels([leaf for *_, leaf, _ in sorted(by_source[source])]) for source in sources}
    top = plain_levels([trees[source][-1][0] for source in sources])
    for number, source in enumerate(sources):
        for place, (_, key, leaf, found) in enumerate(sorted(by_source[source])):
            node, beside = found, []
            for levels, at in ((trees[source], place), (top, number)):
                for row in levels[:-1]:
                    first = at - at % FANOUT
                    left, right = row[first:at], row[at + 1:first + FANOUT]
                    node, at = plain_hash(*left, node, *right), at // FANOUT
                    beside += left + right
            root = top[-1][0]
            yield key, leaf, trees[source][-1][0], root, plain_hash(*beside), node, node == root


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_match_plain_trees(spark, levels):
    rows = [(k, "big", "en", k, f"Text {k}", f"Text {k}", 0, "own") for k in range(600)]
    rows += [(k, f"s{k}", None, None, "é", "é", 0, None) for k in range(700, 740)]
    rows += [(1, None, "en", 1, "Lone", "lone", 0, None), (2, "", "en", 1, None, None, 0, None), (3, "", "", 1, "", None, 0, None),
             (4, "", "en", 1, "a", "a", 0, None), (4, "", "en", 1, "b", "b", 0, None), (4, "", "en", 1, "b", "b", 0, None),
             (None, "big", "en", 1, "a", "A", 0, None)]
    found = verify_copy(spark.createDataFrame(rows, DOCS).repartition(5), levels=levels)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_proofs(rows), key=str)
    assert found.where("not verified").count() == 3


def test_single_and_no_rows(spark):
    rows = [(1, "a", "en", 1, "x", "x", 0, None)]
    docs = spark.createDataFrame(rows, DOCS)
    assert [tuple(row) for row in verify_copy(docs).collect()] == list(plain_proofs(rows))
    assert verify_copy(docs.limit(0)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 300, 4096])
def test_each_node_has_its_own_place_and_the_root_is_first(leaves):
    for height in {levels_above(leaves), 3, 4}:
        places = [node_places(level, np.arange(-(-leaves // FANOUT**level)), leaves, height) for level in range(height + 1)]
        assert sorted(np.concatenate(places).tolist()) == list(range(tree_size(leaves, height)))
        assert levels_above(leaves) > height or places[height].tolist() == [0]
