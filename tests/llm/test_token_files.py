"""Token files: an exact round trip against the tokenizer itself, on odd documents and random text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from dockwatch.llm import token_files

PIECES = [
    *"abcXYZéßĀıİΣσς.,;:!?'\"-_<|>09٣ \n\t\x0b\x1c\x1f\x85\xa0　̧́가中ǅﬁ😀", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "don't", "Hello.", "WORLD!?",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encode_as_whole_texts_do(tokenizer_file, encode):
    draw = random.Random(1)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 40))) for _ in range(5_000)]
    found = token_files.id_encoder(tokenizer_file, 1).encode(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == [encode(text) for text in texts]


def test_round_trip(spark, odd_docs, odd_documents, tokenizer_file, encode, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(odd_docs, tokenizer_file, folder)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    expected = sorted(((i is not None, i or 0), encode(text)) for i, text, _ in odd_documents)
    # Documents that share an id may stand in any order.
    assert sorted(((row.doc_id is not None, row.doc_id or 0), found) for row, found in zip(rows, ids)) == expected
    assert [row.doc_id for row in rows] == [i if known else None for (known, i), _ in expected]
    assert [row.start for row in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [row.n_tokens for row in rows] == list(map(len, ids))


def test_single_documents_are_read_through_the_index(spark, tokenizer_file, encode, tmp_path):
    texts = {i: f"document number {i} " * (i % 5) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, tokenizer_file, str(tmp_path / "files"))
    opened = token_files.TokenFolder(str(tmp_path / "files"))
    assert all(list(map(list, opened.document(i))) == [encode(texts[i])] for i in (0, 7, 150, 299))
    assert opened.document(1000) == []


def test_a_file_of_another_dictionary_is_refused(spark, tokenizer_file, tmp_path):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file, str(tmp_path / "files"))
    opened = token_files.TokenFolder(str(tmp_path / "files"))
    opened.manifest["dictionary"] = "00" * 32
    with pytest.raises(ValueError, match="dictionary"):
        opened.open(0)


def test_no_documents(spark, no_docs, tokenizer_file, tmp_path):
    token_files.write_token_files(no_docs, tokenizer_file, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
