"""Repeated passages, lines and near-duplicate documents against brute force."""

from __future__ import annotations

import random
from collections import Counter

from dockwatch.llm import line_dedup, repeated_passages, simhash


def test_repeated_passages(odd_docs, no_docs, odd_documents):
    size, texts = repeated_passages.WINDOW, [(i, (t or "").split()) for i, t, _ in odd_documents]
    count = Counter(tuple(w[k : k + size]) for _, w in texts for k in range(len(w) - size + 1))
    expected = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - size + 1) if count[tuple(words[k : k + size])] > 1 for j in range(size)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    for settings in ({}, {"sketch_bits": 8, "group_rows": 2}):  # a full sketch and split groups lose nothing
        found = repeated_passages.remove_repeated_passages(odd_docs, **settings).collect()
        assert sorted(map(str, ((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found))) == sorted(map(str, expected))
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def _classes(values, distance):
    root = {v: v for v in values}
    for a in sorted(root):
        for b in sorted(root):
            if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {v: low if r == high else r for v, r in root.items()}
    return root


def test_similar_fingerprints(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {0, *centres, *(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for c in centres for _ in range(8)), *(0xABCD << 48 | rng.getrandbits(12) for _ in range(60))}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    expected = _classes(values, 3)
    rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for group_rows in (100_000, 5):  # whole subtrees, and groups split into pairs of deeper nodes
        found = {r.node: r.root for r in simhash.connected_components(simhash.similar_fingerprints(rows, 3, group_rows)).collect()}
        classes = lambda root: {frozenset(v for v in values if root(v) == r) for r in map(root, values)}
        assert classes(lambda v: found.get(signed(v), signed(v))) == classes(expected.get)


def test_near_duplicates(odd_docs, no_docs, odd_documents):
    found = simhash.near_duplicates(odd_docs).collect()
    prints = {(i, simhash.fingerprint(t or "")) for i, t, _ in odd_documents}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in found} == prints
    root = _classes({p for _, p in prints}, 3)
    for r in found:
        assert r.component_id == min((i for i, p in prints if i is not None and root[p] == root[int(r.fingerprint, 16)]), default=None)
    kept = simhash.one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns and {1, 4, 9} <= {r.doc_id for r in kept.collect()} and 10 not in {r.doc_id for r in kept.collect()}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_lines(spark, odd_docs, no_docs):
    rng, words = random.Random(3), [f"w{i}" for i in range(25)]
    stock, documents = [rng.choices(words, k=rng.randint(1, 14)) for _ in range(30)], []
    for i in range(80):
        lines = [list(rng.choice(stock)) for _ in range(rng.randint(0, 4))]
        for line in lines:
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(words)
        documents.append((i, "\n".join(map(" ".join, lines))))
    seen, expected = [], set()
    for i, text in documents:
        for k, line in enumerate(text.split("\n")):
            if own := set(line.split()):
                if any(5 * len(own & other) >= 4 * len(own | other) for other in seen):
                    expected.add((i, k))
                seen.append(own)
    found = line_dedup.repeated_lines(spark.createDataFrame(documents, "doc_id long, text string"))
    assert {(r.doc_id, r.line_no) for r in found.collect()} == expected
    cleaned = line_dedup.remove_repeated_lines(odd_docs)
    assert {r.doc_id: r.text for r in cleaned.collect()}[6] == "the same line\nanother line"
    assert cleaned.count() == odd_docs.count() and line_dedup.remove_repeated_lines(no_docs).count() == 0
