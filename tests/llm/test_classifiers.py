"""Language, quality, toxicity and licences: accuracy on rows that weren't learned from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import no_docs, odd_docs, odd_texts, prose
from tillflow.llm import language, licences, quality, toxicity
from tillflow.llm.sampling import draw, remainder


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return tuple(spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))


def test_draws_are_bounded_and_stable(spark):
    rows = spark.range(0, 100).select("id", (F.col("id") % 3).alias("kind"))
    assert draw(rows, "id", 10).count() == 10
    first = draw(rows, "id", 7, by="kind")
    assert {r["count"] for r in first.groupBy("kind").count().collect()} == {7}
    assert sorted(first.collect()) == sorted(draw(rows.repartition(9), "id", 7, by="kind").collect())


def test_languages_of_held_out_documents(tables):
    docs, held_out = tables[0], remainder("doc_id", 5) == 0
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert language.accepted(docs, model).count() > 0.98 * docs.count()


def test_mixed_languages_have_a_narrow_margin(spark):
    rows = [(i, prose(lang, i, 200), lang) for i, lang in enumerate(["en", "de"] * 20)]
    learned = language.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    mixed = " ".join(w for pair in zip(prose("en", 91, 300).split(), prose("de", 92, 300).split(), strict=True) for w in pair)
    assert learned.predict(prose("en", 90, 300))[::3] == ("en", True)
    assert not learned.predict(mixed)[3]
    assert not learned.predict(prose("en", 93, 300) + "\n" + prose("de", 94, 300))[3]


def test_texts_in_one_learned_language_stay_and_others_go(tables):
    docs, held_out = tables[0].where("length(text) > 200"), remainder("doc_id", 5) == 0
    texts = {lang: [r.text for r in docs.where(held_out & (F.col("lang") == lang)).collect()] for lang in ("en", "fr")}
    learned, without = language.learn(docs.where(~held_out)), language.learn(docs.where(~held_out & (F.col("lang") != "fr")))

    def kept(model, found):
        return np.mean([model.predict(text)[3] for text in found])

    assert kept(learned, texts["en"]) > 0.97 and kept(learned, texts["fr"]) > 0.9
    assert kept(without, texts["fr"]) < 0.1
    pairs = [[text[:600].split() for text in pair] for pair in zip(texts["en"], texts["fr"], strict=False)]
    assert kept(learned, [" ".join(a + b) for a, b in pairs]) < 0.25
    assert kept(learned, [" ".join(w for two in zip(a, b, strict=False) for w in two) for a, b in pairs]) < 0.25


def test_languages_of_odd_documents(spark):
    docs = odd_docs(spark)
    model = language.learn(docs)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {i for i, r in got.items() if i is not None and r.lang_pred == "und"} == {0, 1, 2, 4, 5}
    assert language.accepted(docs, model).columns == docs.columns
    assert language.accepted(no_docs(spark), language.learn(no_docs(spark))).count() == 0
    assert language.learn(no_docs(spark)).predict("text")[0] == "und"


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    held_out = remainder("doc_id", 4) == 2
    model = quality.learn(docs, labels.where(~held_out))
    found = quality.score(docs, model).join(labels.where(held_out), "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in found]) > 0.95


def test_chain_marginals_against_all_label_sequences():
    rng = np.random.default_rng(2)
    counts, moves = np.array([3, 1, 4]), rng.standard_normal((2, 2))
    good = rng.standard_normal(8)
    got = quality._Chains(counts).marginals(good, moves)[0][:, 1]
    for first, n in zip((0, 3, 4), counts, strict=True):
        labels = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T
        weight = np.exp(labels @ good[first : first + n] + sum(moves[labels[:, t], labels[:, t + 1]] for t in range(n - 1)))
        assert np.allclose(got[first : first + n], weight @ labels / weight.sum())


def test_quality_of_odd_documents(spark):
    docs = odd_docs(spark)
    model = quality.fit([prose("en", 1, 200), "!! ## !! ##\n$$ %% !!"] * 20, [1, 0] * 20)
    got = quality.score(docs, model).collect()
    assert len(got) == len(odd_texts()) and all(0 <= r.score <= 1 for r in got)
    kept = quality.good_enough(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id = 9").count() == 1
    labels = spark.createDataFrame([(None, None), (3, None), (4, 7)], "doc_id bigint, quality int")
    undecided = quality.learn(docs, labels)
    assert quality.good_enough(docs, undecided).count() == docs.count()
    assert quality.good_enough(no_docs(spark), undecided).count() == 0


def test_toxicity_chain(spark):
    """Invented words stand for insults."""
    rows = []
    for i in range(240):
        text, rude, crude = prose("en", i, 80), i % 4 == 0, i % 8 == 0
        rows.append((i, text + " grobian grobianus" * rude + " snotling snotlings" * crude, int(rude and not crude), int(crude), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rude int, crude int, toxic int")
    model = toxicity.learn(docs.where("doc_id < 160"), docs.drop("text"), ("rude", "crude", "toxic"))
    for r in toxicity.score(docs.where("doc_id >= 160"), model).collect():
        assert (r.toxic >= 0.5, r.crude >= 0.5) == (rows[r.doc_id][4], rows[r.doc_id][3])
    odd = toxicity.score(odd_docs(spark), model).collect()
    assert len(odd) == len(odd_texts()) and not any(r.toxic >= 0.5 for r in odd)
    nothing = toxicity.learn(no_docs(spark), docs.drop("text"), ("rude", "toxic"))
    assert toxicity.score(docs, nothing).where("toxic < 0.01").count() == 240


def test_texts_without_a_category_label_do_not_count_against_it():
    """Invented words stand for insults."""
    rude = np.arange(240) % 4 == 0
    texts = [prose("en", i, 80) + " grobian grobianus" * r for i, r in enumerate(rude.tolist())]
    marked = np.stack([rude, rude], 1).astype(float)
    marked[rude & (np.arange(240) % 16 != 0), 0] = np.nan  # most rude texts
    model = toxicity.train(texts, marked, ("rude", "toxic"))
    found = model.probabilities(toxicity.Features.of([toxicity.Words(model.numbers).of(t) for t in texts]))
    assert np.array_equal(found >= 0.5, np.stack([rude, rude], 1))


def test_licence_notices(spark):
    notices = {
        1: ("Released under the MIT License.", "MIT"),
        2: ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
        3: ("This library is licensed under the GNU Lesser General Public License, version 3.", "LGPL"),
        4: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC"),
        5: ("Released under a proprietary license by its makers.", "unknown"),
    }
    plain = {i: prose("en", i, 60) for i in range(10, 40)} | {6: "The school is open and the licence plate of the car is new."}
    texts = {i: f"{plain[i + 10]}\n{text}\n" for i, (text, _) in notices.items()} | plain
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    model = licences.learn(docs)
    found = {r.doc_id: r for r in licences.scan(docs, model).collect()}
    assert {i: r.family for i, r in found.items()} == {i: family for i, (_, family) in notices.items()}
    assert all(texts[i][r.start : r.start + len(r.notice)] == r.notice == notices[i][0] for i, r in found.items())
    assert licences.scan(odd_docs(spark), model).count() == 0
    assert licences.scan(no_docs(spark), licences.learn(no_docs(spark))).count() == 0


def test_wrapped_licence_notices(spark):
    notices = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
        "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
        "GPL": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by""",
        "unknown": """All rights reserved. No part of this work may be copied or distributed
without written permission of the copyright holder.""",
    }
    texts = [f"{prose('en', i, 60)}\n{notice}\n{prose('en', i + 50, 60)}" for i, notice in enumerate(notices.values())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = licences.train([line for i in range(10, 40) for line in prose("en", i, 60).split("\n")])
    found = licences.scan(docs, model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.family, r.notice) for r in found] == [(i, *notice) for i, notice in enumerate(notices.items())]
    assert all(texts[r.doc_id][r.start :].startswith(r.notice) for r in found)
