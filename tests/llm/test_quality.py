"""The pairwise quality model on labelled rows that it never saw."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clearbook.llm.quality import (drop_low_quality, held_out, labelled_features, score_quality, text_features,
                                   train_quality)


def corpus(spark, n=400):
    # Made-up texts: plain sentences against shouting, symbols and repetition.
    rng = random.Random(6)
    words = ["river", "stone", "walks", "under", "quiet", "light", "maple", "seven", "carry"]
    rows, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(30, 90))]
        bad = i % 4 == 0
        if bad:
            text = rng.choice([[w.upper() + "!!" for w in text], [w + "###" for w in text],
                               [text[0]] * len(text)])
        rows.append((i, " ".join(text) + "."))
        labels.append((i, int(not bad)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int"), dict(labels))


def test_held_out_documents_are_ranked_and_cut_right(spark):
    documents, labels, truth = corpus(spark)
    scored = score_quality(documents, train_quality(documents, labels)).where("held_out").collect()
    right = sum(r.predicted == truth[r.doc_id] for r in scored) / len(scored)
    assert len(scored) > 40 and right > 0.93
    assert all(0 <= r.score <= 1 for r in scored)


def test_held_out_labels_do_not_matter(spark):
    documents, labels, _ = corpus(spark, 120)
    flipped = labels.selectExpr(
        "doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - quality, quality) quality")
    assert train_quality(documents, labels) == train_quality(documents, flipped)


def test_weights_come_from_all_pairs(spark):
    documents, labels, _ = corpus(spark, 240)
    labels = labels.withColumn("quality", F.when(F.col("doc_id") % 11 == 0, 1 - F.col("quality"))
                               .otherwise(F.col("quality")))
    rows = (documents.join(labels, "doc_id").where(~held_out(F.col("doc_id")))
            .select("quality", text_features(F.col("text")).alias("f")).collect())
    x, good = np.array([r.f for r in rows]), np.array([r.quality == 1 for r in rows])
    scale = x.std(0)
    x = (x - x.mean(0)) / np.where(scale < 1e-4, 1, scale)
    difference = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    weight = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(difference @ weight))
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / len(p) + 1e-3 * np.eye(len(weight))
        weight += np.linalg.solve(curve, difference.T @ p / len(p) - 1e-3 * weight)
    model = train_quality(documents, labels)
    got = np.array(model.weight) * np.where(scale < 1e-4, 1, scale)
    assert np.abs(got - weight).max() < 0.01 * np.abs(weight).max()


def test_every_labelled_document_counts_for_the_cut(spark):
    # Made-up texts: random letters, digits and signs in words of random lengths.
    parts = [F.expr(f"substr(base64(unhex(hex(xxhash64(id, {i})))), 1, 3 + cast(pmod(hash(id, {i}), 9) as int))")
             for i in range(12)]
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *parts).alias("text"))
    labels = documents.select("doc_id", F.expr("cast(pmod(hash(doc_id), 4) > 0 as int)").alias("quality"))
    learned = documents.where(~held_out(F.col("doc_id")))
    rejected = score_quality(learned, train_quality(documents, labels)).where("predicted = 0").count()
    bad = learned.join(labels, "doc_id").where("quality = 0").count()
    assert abs(rejected - bad) <= 5            # texts of equal scores fall on one side


def test_texts_are_not_shuffled_to_their_labels(spark, tmp_path):
    documents, labels, _ = corpus(spark, 40)
    documents.write.parquet(f"{tmp_path}/documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        features = labelled_features(spark.read.parquet(f"{tmp_path}/documents"), labels)
        plan = features._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "text#" in plan and "text#" not in plan[:plan.index("Exchange")]


def test_odd_rows_and_missing_labels(spark):
    odd = spark.createDataFrame([(None, "a b", 1), (1, None, 2), (2, "", 3), (2, "", 3), (3, "x" * 99_999, 4)],
                                "doc_id long, text string, quality int")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    kept = drop_low_quality(odd, none)
    assert kept.columns == odd.columns and kept.count() == 5
    assert drop_low_quality(odd.limit(0), none).count() == 0
