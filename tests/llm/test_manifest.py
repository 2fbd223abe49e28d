"""The manifest against trees built whole, changed leaf by changed leaf."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clearbook.llm.manifest import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes, at):
    """Root of a whole tree, and the siblings (left, right) of node ``at`` on each level."""
    pairs = []
    while len(nodes) > 1:
        run = at // 8 * 8
        pairs.append((nodes[run:at], nodes[at + 1:run + 8]))
        nodes, at = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], pairs


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {}
    for lang in order:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        leaves[lang] = [leaf(*r) for r in trees[lang]]
    subroots = [climb(leaves[lang], 0)[0] for lang in order]
    out = []
    for number, lang in enumerate(order):
        root, upper = climb(subroots, number)
        for at, row in enumerate(trees[lang]):
            _, pairs = climb(leaves[lang], at)
            folded = leaf(*row[:4], row[4].lower() if row[4] and row[0] and row[0] % 3 == 0 else row[4])
            for left, right in pairs + upper:
                folded = sha(*left, folded, *right)
            proof = sha(*(d for left, right in pairs + upper for d in left + right))
            out.append((row[0], leaves[lang][at], subroots[number], root, proof, folded, folded == root))
    return sorted(out, key=str)


def checked(spark, rows, **options):
    documents = spark.createDataFrame(
        [(*r, 0) for r in rows], "doc_id long, source string, lang string, n_chars int, text string, at int")
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text"))
    got = manifest(documents.repartition(5), changed, **options).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    return sorted(map(tuple, got.collect()), key=str)


@pytest.mark.parametrize("depth", [1, 3])
def test_equals_whole_trees(spark, depth):
    rows = [(i, "web", "en" if i % 3 else "é", i, f"Text {i}" if i % 5 else "plain") for i in range(900, 0, -1)]
    rows += [(2_000 + i, None, f"l{i}", None, None if i % 2 else "") for i in range(9)]
    rows += [(None, "x", None, 1, "A"), (7, "web", "en", 7, "Text 7"), (7, "web", "en", 7, "other"), (3_000, "", "", 0, "Z")]
    assert checked(spark, rows, depth=depth) == expected(rows)


def test_one_document_and_none(spark):
    one = [(3, "s", "en", 1, "A")]
    assert checked(spark, one) == expected(one)
    assert checked(spark, []) == []


def test_a_version_copies_only_the_ancestors_of_its_leaf(spark):
    documents = spark.range(600).selectExpr(
        "id as doc_id", "'s' as source", "'en' as lang", "1 as n_chars", "concat('T', id) as text")
    rows = manifest(documents, F.when(F.col("doc_id") == 5, F.lit("changed"))).collect()
    assert {len(r.version) for r in rows} == {4}
    assert [r.doc_id for r in rows if not r.verified] == [5]
