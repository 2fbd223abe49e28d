"""Text probabilities: a byte-context model (PPM) beside a word-frequency baseline.

The model predicts each symbol from the three before it, by the counts of all
training texts. A symbol never seen in a context costs an escape (method C: the
chance of something new is the share of distinct symbols among the counts), and the
next shorter context decides, without the symbols that the longer one has ruled out.

The context trie has a fixed size and still tells all 256 bytes apart. The 59 most
frequent bytes and the end of a text are one symbol each. Every other byte is two:
one of four lead symbols, then its place in that lead's group. Both are predicted
from their contexts and are context for what follows. So 64 symbols and three
levels of context give 64^4 entries. That table is worked
out once with all escapes resolved, and scoring a symbol is one lookup. The
baseline's vocabulary grows with the corpus, so word counts stay distributed. The
most frequent words, a bounded number, are looked up where a text is read; only the
other words meet the counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.llm.words import folded_bytes
from clearbook.session import staged

#: Words whose counts every task holds.
FREQUENT_WORDS = 200_000

ORDER = 3
SYMBOLS = 64
#: Symbols below ``LEADS`` are single bytes; those from there to ``END`` lead a second symbol.
LEADS, END = 59, 63
#: Stands for the end of a text among its words; no word contains white space.
END_WORD = b"\n"


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def byte_symbols(frequency: np.ndarray) -> np.ndarray:
    """The symbols of each byte, two columns; -1 in the second where one symbol is enough."""
    order = np.argsort(-frequency, kind="stable")
    out = np.full((256, 2), -1, np.int32)
    out[order[:LEADS], 0] = np.arange(LEADS)
    rest = np.arange(256 - LEADS)
    group = -(-len(rest) // (END - LEADS))
    out[order[LEADS:]] = np.column_stack([LEADS + rest // group, rest % group])
    return out


def context_codes(text: bytes, symbols: np.ndarray) -> np.ndarray:
    """For every symbol of the text and the end: itself and the three before it, as one number."""
    found = symbols[np.frombuffer(text, np.uint8)]
    found = found[found >= 0]
    coded = np.full(len(found) + 1 + ORDER, END, np.int32)     # texts start after an end
    coded[ORDER:-1] = found
    out = coded[:-ORDER]
    for i in range(1, ORDER + 1):
        out = out * SYMBOLS + coded[i:len(coded) - ORDER + i]
    return out


def resolve_escapes(counts: np.ndarray) -> np.ndarray:
    """log10 probability of every symbol in every context, from counts of both."""
    counts = counts.reshape(-1, SYMBOLS)
    out = np.empty(counts.shape, np.float32)
    tables = [counts] + [counts.reshape(SYMBOLS**(ORDER - n), SYMBOLS**n, SYMBOLS).sum(0)
                         for n in range(ORDER - 1, -1, -1)]   # shorter and shorter contexts
    step = SYMBOLS**2
    for start in range(0, len(counts), step):
        rows = np.arange(start, start + step)
        left, open_ = np.ones((step, 1)), np.ones((step, SYMBOLS), bool)
        chance = np.zeros((step, SYMBOLS))
        for table in tables:
            seen = table[rows % len(table)] * open_
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            kinds = np.where(kinds == open_.sum(1, keepdims=True), 0, kinds)   # nothing new can follow
            chance += left * seen / np.maximum(total + kinds, 1)
            left = np.where(total > 0, left * kinds / np.maximum(total + kinds, 1), left)
            open_ &= seen == 0
        chance += left * open_ / np.maximum(open_.sum(1, keepdims=True), 1)
        out[start:start + step] = np.log10(chance)
    return out.ravel()


def train_contexts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of each byte and the context table."""
    def totals(count, size: int) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros(size, np.int64)
            for batch in batches:
                for text in batch["text"]:
                    count(found, folded_bytes(text))
            used = np.flatnonzero(found)
            yield pd.DataFrame({"code": used, "n": found[used]})
        rows = (texts.select("text").mapInPandas(run, "code long, n long")
                .groupBy("code").agg(F.sum("n").alias("n")).toPandas())     # at most ``size`` rows
        out = np.zeros(size)
        out[rows["code"].to_numpy(np.int64)] = rows["n"]
        return out

    def count_bytes(found: np.ndarray, text: bytes) -> None:
        found += np.bincount(np.frombuffer(text, np.uint8), minlength=256)

    symbols = byte_symbols(totals(count_bytes, 256))

    def count_contexts(found: np.ndarray, text: bytes) -> None:
        code, n = np.unique(context_codes(text, symbols), return_counts=True)
        found[code] += n

    return symbols, resolve_escapes(totals(count_contexts, SYMBOLS**(ORDER + 1)))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The words above the lowest count that leaves at most ``FREQUENT_WORDS`` of them.

    Thresholds are tried in steps of a few percent, from one row per step.
    """
    step = F.floor(F.log2("c") * 16)
    least, total = float("inf"), 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["step"]
    return counts.where(step >= F.lit(least))


def score_texts(documents: DataFrame, is_held_out: Column) -> DataFrame:
    """Model and baseline log10 probability of every document.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Both models learn from the rows that are not held out. A-Z count as
    a-z; a text ends with an end token, so NULL and empty texts have one token.
    Every row is scored by itself, also where a ``doc_id`` repeats or is NULL.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", is_held_out.alias("held_out"))
    model = spark.sparkContext.broadcast(train_contexts(texts.where("not held_out")))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter = Counter()
            for text in batch["text"]:
                total.update(folded_bytes(text).split())
            total[END_WORD] += len(batch)
            yield pd.DataFrame({"word": list(total), "c": list(total.values())})

    counts = staged(texts.where("not held_out").select("text").mapInPandas(count_words, "word binary, c long")
                    .groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    tokens, distinct, ends = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("word") == F.lit(END_WORD), F.col("c"))), F.lit(0))).first()
    everything = float(tokens + distinct + 1)
    frequent = frequent_words(counts).toPandas()        # at most FREQUENT_WORDS rows
    known_words = spark.sparkContext.broadcast(dict(zip(
        map(bytes, frequent["word"]), np.log10((frequent["c"].to_numpy(float) + 1) / everything).tolist())))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, table = model.value
        look_up = known_words.value.get
        end = np.log10((ends + 1) / everything)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                sums, rest, owners, numbers = [], [], [], []
                for text in map(folded_bytes, part["text"]):
                    found = Counter(text.split())
                    n = np.fromiter(found.values(), np.int64, len(found))
                    base = np.fromiter(map(look_up, found, repeat(np.nan)), float, len(found))
                    left = np.isnan(base)
                    score = table[context_codes(text, symbols)].sum(dtype=float)
                    sums.append((row, n.sum() + 1, n[~left].sum() + (ends > 0),
                                 (n * base)[~left].sum() + end, score))
                    rest += compress(found, left)
                    numbers.append(n[left])
                    owners.append(np.full(len(numbers[-1]), row))
                    row += 1
                whole = pd.DataFrame(sums, columns=["row", "n_tokens", "n_known", "base_score", "score"])
                yield whole.assign(doc_id=part["doc_id"].array, held_out=part["held_out"].array, word=None, n=0)[order]
                if rest:
                    yield pd.DataFrame({"row": np.concatenate(owners), "word": rest, "n": np.concatenate(numbers)}) \
                        .reindex(columns=order)

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
              "score double, word binary, n long")
    order = [field.split()[0] for field in schema.split(", ")]
    described = staged(texts.mapInPandas(describe, schema), "described-texts")
    c = F.coalesce("c", F.lit(0))
    rare = (described.where("word is not null").select("row", "word", "n").join(counts, "word", "left")
            .select("row", F.when(c > 0, F.col("n")).otherwise(0).alias("n_known"),
                    (F.col("n") * F.log10((c + 1) / F.lit(everything))).alias("base_score")))
    return (described.where("word is null").drop("word", "n").unionByName(rare, allowMissingColumns=True)
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
                F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
                F.sum("score").alias("score")).drop("row"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every text of the ``documents`` table."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), held_out(F.col("doc_id")))
