"""Line rules, decontamination, quality classifier and source mixing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.llm import decontamination, line_rules, quality_classifier, source_mixing
from dockwatch.llm.item_index import ItemIndex


def test_line_rules(spark, odd_docs, no_docs, odd_documents):
    found = {r.doc_id: r for r in line_rules.apply_line_rules(odd_docs).collect()}
    for i, text, _ in odd_documents:
        words, covered = (text or "").split(), set()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen: dict = {}
        for k, w in enumerate(windows):
            if w in seen:
                covered |= {k, k + 1, k + 2, seen[w], seen[w] + 1, seen[w] + 2}
            seen.setdefault(w, k)
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(covered))
        assert found[i].kept_text == (text or "")  # no line is common here
    assert line_rules.apply_line_rules(no_docs).count() == 0


def test_boilerplate_rejects_documents_with_little_else(spark):
    footer, own = " ".join(f"foot{i}" for i in range(60)), lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    rows = [(i, own(i, 100 if i else 5) + "\n" + footer, "host") for i in range(30)] + [(99, own(99, 5) + "\n" + footer, "other")]
    found = {r.doc_id: r for r in line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not found[0].kept and found[0].boilerplate_words == 60
    assert found[1].kept and found[99].kept and found[99].boilerplate_words == 0


def test_boilerplate_lines_leave_the_text(spark):
    rows = [(i, f"Home | About\n\nOwn line {i}\r\n  home |  ABOUT \nlast {i}\nAll rights reserved\n", "host") for i in range(30)]
    rows += [(30, "Home | About\nAll rights reserved", "host"), (31, rows[0][1], "other"), (32, rows[0][1], None)]
    found = {r.doc_id: r.kept_text for r in line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: f"\nOwn line {i}\r\nlast {i}\n" for i in range(30)} | {30: "", 31: rows[0][1], 32: rows[0][1]}


def test_a_large_host_has_boilerplate_in_every_language(spark):
    footers = ["All rights reserved", "Tous droits réservés", "Alle Rechte vorbehalten", "Todos los derechos reservados", "Tutti i diritti riservati"]
    rows = [(i, f"text {i}\n{footers[i % 5] if i < 1050 else f'quote {i % 30}'}", "host") for i in range(5400)]  # 210 texts are under 4% of them
    found = {r.doc_id: r.kept_text for r in line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: f"text {i}" if i < 1050 else text for i, text, _ in rows}


def test_boilerplate_counts_every_time_it_stands(spark):
    line = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    text = lambda i: "\n".join([line("menu", 24), line(f"own{i}x", 27), line("foot", 25), line("Menu", 24)])
    rows = [(i, text(i), "host") for i in range(30)] + [(0, text(0), "host"), (0, text(0), "other")]
    found = line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.boilerplate_words, r.base_failed, r.kept) for r in found) == [(0, False, True)] + [(73, False, False)] * 31


def test_index_search_equals_scoring_every_piece():
    rng, words = random.Random(1), [f"w{i}" for i in range(60)]
    index = ItemIndex([rng.choices(words, k=rng.randint(1, 90)) for _ in range(70)])
    for least in (0.2, 0.5, 0.8):
        terms = set(rng.sample(range(len(index.term)), 30))
        scores = np.zeros(len(index.item_of))
        for t in terms:
            scores[index.ids[t]] += index.scores[t]
        found = index.search(terms, least)
        assert dict(found) == {p: pytest.approx(s) for p, s in enumerate(scores) if s >= least}


def test_benchmark_items_are_found(spark, odd_docs, no_docs):
    rng = random.Random(2)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    items = [(i, f"{sentence(20)}? {sentence(8)}.") for i in range(30)] + [(98, None), (99, "")]
    texts = [(i, f"{sentence(100)} {items[i][1].upper() if i < 10 else ''} {sentence(90)}") for i in range(20)]
    texts.append((20, sentence(30) + " " + items[5][1].split("?")[0]))  # the question alone is no leak
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    scores = []
    for block_chars in (10**6, 500):
        found = decontamination.find_benchmark_items(docs, benchmark, min_score=0.4, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(10)}
        scores.append({r.doc_id: pytest.approx(r.score) for r in found})
    assert scores[0] == scores[1]  # whichever items share an index
    assert {r.doc_id for r in decontamination.without_benchmark_items(docs, benchmark).collect()} == set(range(10, 21))
    assert decontamination.find_benchmark_items(odd_docs, benchmark).count() == decontamination.find_benchmark_items(no_docs, benchmark).count() == 0


def test_quality_on_held_out_rows(spark, sf001, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.train_quality(docs, labels)
    scored = quality_classifier.score_quality(docs, model).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert quality_classifier.score_quality(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.keep_good(odd_docs, model).columns == odd_docs.columns
    assert quality_classifier.score_quality(no_docs, quality_classifier.train_quality(no_docs, labels)).count() == 0


def test_share_of_good_texts_comes_from_all_documents(spark):
    rng = random.Random(4)
    good = lambda: " ".join("".join(rng.choices("etaoinsh", k=rng.randint(2, 8))) for _ in range(30)) + "."
    bad = lambda: " ".join("".join(rng.choices("#$%&|<>0123", k=rng.randint(2, 8))) for _ in range(30))  # made up for the test
    ids = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    # The unlabelled documents that the sample takes are mostly bad, though three in four of all are good.
    rows = [(i, good() if i % 4 == 0 or k >= 1000 else bad()) for k, i in enumerate(ids)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, 1) for i in range(0, 4000, 4)], "doc_id long, quality int")
    assert quality_classifier.train_quality(docs, labels, sample_rows=600).prior == pytest.approx(0.75, abs=0.06)


def test_quality_where_every_document_has_a_label(spark):
    rng = random.Random(6)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(30))
    rows = [(i, text("etaoinsh") + "." if i % 2 else text("#$%&|<>0123")) for i in range(600)]  # made up for the test
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels)).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scored) > 0.95 * len(scored)


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(1, 9)), f"s{min(i % 7, 3)}") for i in range(900)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by_source = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    total, weights, targets = by_source["size"].sum(), [5, 2, 1, 5], [0.0] * 4
    limits, open_ = list(3 * by_source["size"]), {0, 1, 2, 3}
    while open_:  # share out, stop what is above its limit, share the rest again
        left, weight = total - sum(limits[s] for s in range(4) if s not in open_), sum(weights[s] for s in open_)
        targets = [left * weights[s] / weight if s in open_ else limits[s] for s in range(4)]
        if not (above := {s for s in open_ if targets[s] > limits[s]}):
            break
        open_ -= above
    assert list(by_source.target) == pytest.approx(targets)
    assert (abs(by_source.taken - by_source.target) <= 5).all() and (mixed.taken <= 3 * mixed["size"]).all()
    first = [p[0] for p in mixed.positions if len(p)]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1
    assert source_mixing.mix_sources(odd_docs).count() == odd_docs.count() and source_mixing.mix_sources(no_docs).count() == 0
    assert sorted(source_mixing.training_rows(odd_docs).columns) == sorted(odd_docs.columns)
