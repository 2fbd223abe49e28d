"""License notices in documents: short notices, file headers and full texts.

A document's word runs are hashed, and overlapping windows of them are sketched by
MinHash. Documents in which a window of about a known text's length shares a value with that
text's sketch are candidates. One common value is enough (bands of one row). Where 80 % of a
text is there, it shares at least 35 % of the runs of such a window, and all ``HASHES`` values
differ in one of 30,000 cases only. Texts of less than two blocks of runs have windows of
one run and can't be missed. A window can only share a value with a sketch if it holds the word
run that gave it, so documents without any of those few runs need no sketches.

The runs of a candidate then meet those of the retrieved texts in a join, so the share of a
text that a stretch of the document holds is counted exactly. The stretches overlap and
follow the length of the known text, which lies whole in one of them.

Related licenses share most of their words. A text that would also be found in the text
of another license needs half of the runs that this rival lacks, such as those with
its version number.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from importlib.resources import files

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.functions.columns import bounded_broadcast
from clearbook.llm.words import folded_bytes, lower_ascii, mix64

#: Short notices by license identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
SHINGLE = 5
#: MinHash functions, runs in a block, and longest to shortest text that share a window length.
HASHES = 24
BLOCK = 16
SPREAD = 1.5

_WORD = re.compile(r"[^\W_]+")
#: Numbers and hashes have 63 bits, so that they sort alike as signed and as unsigned integers.
_FUNCTIONS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(1)


def _shingles(text: Column) -> Column:
    """Runs of ``SHINGLE`` words (letters and digits only) in order."""
    tokens = F.filter(F.split(lower_ascii(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(words: Column) -> Column:
        return F.transform(
            F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1))
            .otherwise(F.array().cast("array<int>")),
            lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))

    # The outer transform binds the words, so that the text is split once and not for every run.
    return F.transform(F.array(tokens), runs)[0]


def _hashed_runs(text: Column) -> Column:
    """Hashes of the runs of ``text`` in order."""
    return F.transform(_shingles(text), lambda run: F.shiftrightunsigned(F.xxhash64(run), 1))


def run_hashes(text: str | None) -> np.ndarray:
    """The values of ``_hashed_runs`` for one text."""
    words = _WORD.findall(folded_bytes(text).decode("utf-8", "replace"))
    return np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + SHINGLE]), 42) >> 1
                     for i in range(len(words) - SHINGLE + 1)], np.uint64)


def block_minima(runs: np.ndarray) -> np.ndarray:
    """A row per MinHash function with its smallest value in each block of runs.

    Hashes are spread evenly, so any of them is as likely as the others to be the smallest
    after an exclusive or with a function's number.
    """
    starts = np.arange(0, len(runs), BLOCK)
    return np.stack([np.minimum.reduceat(runs ^ number, starts) for number in _FUNCTIONS])


def window_minima(minima: np.ndarray, length: int, step: int) -> np.ndarray:
    """The sketches of windows of ``length`` blocks, a new one every ``step`` blocks."""
    blocks = minima.shape[1]
    starts = np.arange(0, blocks, step)
    ends = np.minimum(starts + length, blocks)
    closed = np.hstack([minima, minima[:, -1:]])                    # an end may lie behind the last block
    return np.minimum.reduceat(closed, np.stack([starts, ends], 1).ravel(), axis=1)[:, ::2]


def window_lengths(lengths: Iterable[int]) -> list[tuple[int, int]]:
    """Length and step in blocks of the windows that hold texts of these numbers of runs."""
    windows, covered = [], float("inf")
    for length in sorted(lengths, reverse=True):
        if length * SPREAD < covered:
            blocks = -(-length * 11 // (10 * BLOCK))                # room for inserted words
            step = max(1, blocks // 4)
            windows.append((blocks + step, step))
            covered = length
    return windows


def text_sketches(known: Iterable[str]) -> tuple[list[np.ndarray], np.ndarray, list[tuple[int, int]]]:
    """The sketch of each known text, the runs that gave their values, and the windows to compare."""
    runs = [run_hashes(text) for text in known]
    long = [len(r) >= 2 * BLOCK for r in runs]
    sketches = [block_minima(r).min(1) if is_long else r for r, is_long in zip(runs, long)]
    sources = [s ^ _FUNCTIONS if is_long else s for s, is_long in zip(sketches, long)]
    return (sketches, np.unique(np.concatenate([np.empty(0, np.uint64), *sources])),
            window_lengths(len(r) for r, is_long in zip(runs, long) if is_long))


def text_finder(known: Iterable[str]) -> Callable[[str | None], list[int]]:
    """A function from one text to the numbers of the known texts that it may hold.

    It finds the same as ``candidates`` and needs no Spark session.
    """
    sketches, _, windows = text_sketches(known)

    def find(text: str | None) -> list[int]:
        document = run_hashes(text)
        if not len(document):
            return []
        minima = block_minima(document)
        values = np.concatenate([document, *[window_minima(minima, *w).ravel() for w in windows]])
        return [i for i, sketch in enumerate(sketches) if np.isin(sketch, values).any()]
    return find


def _longs(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int64))


def _window_values(runs: Column, windows: list[tuple[int, int]]) -> Column:
    """The values of the sketches of all windows of a document's runs, and the runs themselves."""
    def minima(values: Column, length: int, step: int, of: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(values), F.lit(step)),
                           lambda start: F.array_min(of(F.slice(values, start, length))))

    def blocks(number: Column) -> Column:
        return minima(runs, BLOCK, BLOCK, lambda part: F.transform(part, lambda run: run.bitwiseXOR(number)))

    def sketches(smallest: Column) -> Column:
        return F.concat(*[minima(smallest, length, step, lambda part: part) for length, step in windows])

    if not windows:
        return runs
    return F.concat(runs, F.flatten(F.transform(F.transform(_longs(_FUNCTIONS), blocks), sketches)))


def candidates(documents: DataFrame, known: list[str]) -> DataFrame:
    """``doc_id, text, found`` of the documents that may hold a known text, with those texts' numbers."""
    sketches, sources, windows = text_sketches(known)
    numbers = F.lit(np.arange(len(sketches), dtype=np.int32))
    by_number = F.array(*map(_longs, sketches)).cast("array<array<bigint>>")
    every = _longs(np.unique(np.concatenate([np.empty(0, np.uint64), *sketches])))

    def search(runs: Column) -> Column:
        shared = F.array(F.array_intersect(_window_values(runs, windows), every))
        found = F.transform(shared, lambda values: F.filter(
            numbers, lambda i: F.arrays_overlap(F.get(by_number, i), values)))[0]
        return F.when(F.arrays_overlap(runs, _longs(sources)), found)

    # The outer transforms bind what is used more than once, so that it is worked out once.
    found = F.transform(F.array(_hashed_runs(F.col("text"))), search)[0]
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .withColumn("found", found).where(F.size("found") > 0))


def known_texts() -> list[tuple[str, str]]:
    """License identifier and text of all short notices, file headers and full texts."""
    texts = [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8"))
             for f in files("clearbook.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    return [*NOTICES.items(), *sorted(texts)]


def _known_runs(spark: SparkSession, known: Iterable[tuple[str, str]],
                containment: float) -> DataFrame:
    """The distinct runs of each known text, once per rival; ``own`` marks those the rival lacks."""
    texts = [(row.license, row.runs, set(row.runs)) for row in spark.createDataFrame(
        list(known), "license string, text string")
        .select("license", _shingles(F.col("text")).alias("runs")).collect()]
    rows = []
    for i, (license, in_order, runs) in enumerate(texts):
        rivals = [other for name, _, other in texts
                  if name != license and len(runs & other) >= containment * len(runs)] or [runs]
        stretch = len(in_order) * 5 // 4 + 8                        # room for inserted words
        for j, rival in enumerate(rivals):
            rows += [(i, license, len(runs), stretch, len(rivals), j, len(runs - rival), run,
                      int(run not in rival)) for run in sorted(runs)]
    return spark.createDataFrame(rows, "known int, license string, n_runs int, stretch int, "
                                 "n_rivals int, rival int, n_own int, run string, own int")


def scan_licenses(documents: DataFrame, known: Iterable[tuple[str, str]] | None = None,
                  containment: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, first_word`` for every license in a document.

    ``known`` has license identifiers and texts, by default ``known_texts()``. One
    row per document and license with the best share found of one of its texts and
    the earliest position (in words, from 0) of a run of such a text. Documents
    without a notice, NULL and empty texts give no row. Rows that repeat a
    ``doc_id`` count as one document. Other columns of ``documents`` are ignored. A known
    text needs at least five words.
    """
    known = known_texts() if known is None else list(known)
    runs = _known_runs(documents.sparkSession, known, containment)
    part = F.floor(F.col("at") / F.col("stretch"))
    text = ["doc_id", "known", "license", "n_runs", "n_rivals", "part"]
    share = F.col("found") / F.col("n_runs")
    return (candidates(documents, [text for _, text in known])
            .select("doc_id", "found", F.posexplode(_shingles(F.col("text"))).alias("at", "run"))
            .join(bounded_broadcast(runs), "run").where(F.array_contains("found", F.col("known")))
            .withColumn("part", F.explode(F.array(part, part - 1)))
            .groupBy(*text, "rival", "n_own", "run", "own").agg(F.min("at").alias("at"))
            .groupBy(*text, "rival", "n_own").agg(F.count("*").alias("found"), F.min("at").alias("at"),
                                                  F.sum("own").alias("found_own"))
            .where((share >= containment) & (F.col("found_own") * 2 >= F.col("n_own")))
            .groupBy(*text).agg(F.count("*").alias("beaten"), F.max(share).alias("share"),
                                F.min("at").alias("at"))
            .where("beaten = n_rivals")
            .groupBy("doc_id", "license")
            .agg(F.max("share").alias("containment"), F.min("at").alias("first_word")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
