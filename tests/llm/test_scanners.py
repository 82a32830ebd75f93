"""Personal data, secrets and token counts against plain regular expressions and whole encodings."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from dockwatch.llm import personal_data, secret_scan, token_counts
from dockwatch.llm.char_tagger import N_SYMBOLS, CharTagger, symbols
from dockwatch.llm.spans import digest

# All addresses, numbers and credentials here are made up for the test.
PRIVATE = "Mail jo.doe@mail.example.com, ip 10.0.0.255 or 999.1.1.1, card 4111 1111 1111 1111 (not 4111 1111 1111 1112), call +1 (212) 555-0134."
KEY = "a" * 30
SECRETS = f'Password = "hunter22" token: abc AKIA{"Z" * 16} {"0f" * 12} ghp_{KEY}{secret_scan.base62_crc32(KEY)} ghp_{KEY}000000'


def test_rules_find_the_well_formed_spans():
    found = [(kind, PRIVATE[a:b]) for kind, a, b in personal_data.rule_spans(PRIVATE)]
    assert found == [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0134")]


@pytest.mark.parametrize("text", ["a@b.c@d.e.f", "@x.y", "a@@b.c", "a@b", "x a.b@c-d.e-f.g, q@r.s", "é@a.b", "1@2.3@4.5@"])
def test_email_rule_is_the_leftmost_match(text):
    expected = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(a, b) for kind, a, b in personal_data.rule_spans(text) if kind == "email"] == expected


def test_tagger_gradients_match_differences():
    tagger, rng = CharTagger(2, hidden=4), np.random.default_rng(0)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    x, y = rng.integers(1, N_SYMBOLS, (7, 3)), np.zeros((7, 3), int)
    y[2], y[3] = 1, 2
    _, grad = tagger.gradients(x, y)
    for name, values in tagger.p.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), values.shape)
        losses = []
        for step in (1e-5, -2e-5):
            values[at] += step
            losses.append(tagger.gradients(x, y)[0])
        values[at] += 1e-5
        assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_no_window_begins_within_a_span():
    """A span that a window cuts still has a first character there."""
    tagger = personal_data.default_tagger()
    text = "reach me at jane.smith (at) mail.example.org or (212) 555-0187 "
    tags = tagger.decode(np.stack([symbols((text * 3)[cut:], personal_data.WINDOW) for cut in range(len(text))]))
    assert not ((tags[:, 0] > 0) & (tags[:, 0] % 2 == 0)).any() and (tags[:, 0] % 2).any()


def test_tagger_on_texts_that_it_was_not_trained_for():
    """Spelt-out addresses and local phone numbers between plain English words, which the training examples lack."""
    draw, words = random.Random(9), "please send the signed form back to our office before next friday and keep a copy for yourself thanks".split()
    hits = spans = 0
    for _ in range(200):
        user, host = draw.choice(["maria.lopez", "office", "b.chen", "sales22"]), draw.choice(["northlake", "harbor-inn", "cityhall"])
        span = draw.choice([f"{user} (at) {host}.org", f"{user} [at] {host}.net", f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}", f"{draw.randint(200, 999)}-555-{draw.randint(1000, 9999)}"])
        before = " ".join(draw.choices(words, k=draw.randint(0, 30)))
        text = f"{before} {span} {' '.join(draw.choices(words, k=20))}"
        (pieces,) = personal_data.tagged_pieces([text], personal_data.default_tagger())
        found = {text[a:b] for _, a, b in personal_data.reconciled(text, pieces, personal_data.rule_spans(text))}
        hits, spans = hits + (span in found), spans + len(found)
    assert hits >= 0.8 * 200 and hits >= 0.8 * spans


def test_tagger_adds_spans_and_keeps_the_rules(spark, odd_docs, no_docs):
    text = PRIVATE + " Or write ann (at) mail.example.com, or call (212) 555-0199 today."
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = personal_data.find_personal_data(rows).collect()
    base = ",".join(f"{k}:{a}:{b}" for k, a, b in personal_data.rule_spans(text))
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) == (1, 1, 1, 1, digest(base))
    assert set(base.split(",")) < set(row.spans.split(","))
    found = personal_data.find_personal_data(odd_docs).collect()
    assert len(found) == odd_docs.count() and {r.spans for r in found} == {""}
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_spans_are_followed_beyond_the_first_windows():
    class LineTagger:
        """Takes every line for an address."""

        def decode(self, x):
            inside = (x != symbols("\n", 1)[0]) & (x != 0)
            return np.where(inside, np.where(np.roll(inside, 1, axis=1) & (np.arange(x.shape[1]) > 0), 2, 1), 0)

    # The address is made up for the test.
    address = "ann." * 30 + "lee (at) mail (dot) department (dot) of (dot) further (dot) studies (dot) university (dot) example (dot) edu"
    text = "some words\n" * 9 + address + "\nmore words" * 9
    assert personal_data.reconciled(text, personal_data.tagged_pieces([text], LineTagger())[0], []) == [("email", 99, 99 + len(address))]


def test_secrets(spark, odd_docs, no_docs):
    (row,) = secret_scan.scan_secrets(spark.createDataFrame([(1, SECRETS)], "doc_id long, text string")).collect()
    spans = [(k, SECRETS[int(a) : int(b)]) for k, a, b in (s.split(":") for s in row.spans.split(","))]
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 3)  # both runs of a's are hex strings too
    assert [s for k, s in spans if k == "assign"] == ['Password = "hunter22']
    assert [s for k, s in spans if k == "checksummed"] == [f"ghp_{KEY}{secret_scan.base62_crc32(KEY)}"]
    assert secret_scan.scan_secrets(odd_docs).count() == odd_docs.count() and secret_scan.scan_secrets(no_docs).count() == 0


def test_token_counts_equal_whole_encodings(spark, odd_docs, no_docs, odd_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    whole = lambda t: len(tokenizer.encode(t, add_special_tokens=False))
    texts = [t or "" for _, t, _ in odd_documents] + ["x" * 3000, "a  b\n\n c\x1cd  e  ", "it's<|endoftext|> it 's", "   ", "é" * 900 + " " + "1 " * 700]
    for chunk in (50, 400, 10**9):
        counter = token_counts.TokenCounter(tokenizer, chunk, chunk // 5)
        assert [counter.count(t) for t in texts if len(t) < 9000] == [whole(t) for t in texts if len(t) < 9000]
    found = {(r.doc_id, r.n_bytes): r.n_tokens for r in token_counts.count_tokens(odd_docs, path).collect()}
    assert found == {(i, len((t or "").encode())): whole(t or "") for i, t, _ in odd_documents}
    assert token_counts.count_tokens(no_docs, path).count() == 0
