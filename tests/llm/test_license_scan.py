"""License notices planted in made-up texts."""

from __future__ import annotations

import random

import numpy as np

from clearbook.llm.license_scan import (BLOCK, NOTICES, block_minima, candidates, known_texts, scan_licenses,
                                        text_finder, window_minima)


def test_planted_notices_are_found_at_their_place(spark):
    filler = " ".join(f"w{i}" for i in range(500))
    rows = [(i, f"{'x ' * i}{notice} {filler}", "a") for i, notice in enumerate(NOTICES.values())]
    rows += [(10, " ".join(NOTICES.values()), "a"), (11, filler, "a"), (12, None, "a"), (13, "", "a"),
             (14, "released UNDER the mit license", None), (15, "under the license", "a"),
             (None, f"{filler} {NOTICES['MIT']}", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = {(r.doc_id, r.license): r for r in scan_licenses(documents).collect()}
    expected = {(i, name) for i, name in enumerate(NOTICES)} | {(10, name) for name in NOTICES}
    assert set(got) == expected | {(14, "MIT"), (None, "MIT")}
    assert all(got[i, name].first_word == i for i, name in enumerate(NOTICES))
    assert scan_licenses(documents.limit(0)).count() == 0


def test_headers_and_full_texts_are_told_apart(spark):
    filler = " ".join(f"w{i}" for i in range(300))
    known = known_texts()
    rows = [(i, f"{filler} {text} {filler}") for i, (_, text) in enumerate(known)]
    rows.append((100, dict(known)["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd. nor")))
    got = {}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert got == {i: {name} for i, (name, _) in enumerate(known)} | {100: {"BSD-3-Clause"}}
    assert {"MIT", "BSD-2-Clause", "MPL-2.0", "LGPL-2.1", "GPL-2.0", "Apache-2.0"} <= {k for k, _ in known}


def test_window_sketches_are_minima_over_their_blocks():
    runs = np.random.default_rng(3).integers(0, 2**63, 333).astype(np.uint64)
    minima = block_minima(runs)
    for length, step in ((1, 1), (4, 1), (7, 3), (50, 9)):
        got = window_minima(minima, length, step)
        expected = [minima[:, start:start + length].min(1) for start in range(0, -(-333 // BLOCK), step)]
        assert (got == np.stack(expected, 1)).all()


def test_partial_texts_are_retrieved_anywhere_in_a_document():
    rng, known = random.Random(5), known_texts()
    find = text_finder([text for _, text in known])
    for number, (_, text) in enumerate(known):
        words = text.split()
        kept = words if len(words) < 40 else words[:len(words) * 17 // 20]      # the end is missing
        for _ in range(10):
            before, after = ([f"w{rng.random()}" for _ in range(rng.randrange(3_000))] for _ in range(2))
            assert number in find(" ".join(before + kept + after))
    assert find(None) == find("") == find("four words only here") == find("w " * 5_000) == []
    assert text_finder([])("any text of five words") == []


def test_tables_are_searched_without_python_workers(spark):
    rng, known = random.Random(7), [text for _, text in known_texts()]
    find, rows = text_finder(known), [(-1, None), (-2, ""), (-3, "four words only here"), (-4, "w " * 500)]
    for i in range(60):
        words = rng.choice(known).split()
        start = rng.randrange(len(words))
        before, after = ([f"w{rng.random()}" for _ in range(rng.randrange(300))] for _ in range(2))
        rows.append((i, " ".join(before + words[start:start + rng.randrange(5, 600)] + after)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.found for r in candidates(documents, known).collect()}
    assert found == {i: numbers for i, text in rows if (numbers := find(text))}
    assert 10 < len(found) < 60
    assert candidates(documents, []).count() == 0
    plan = scan_licenses(documents)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
