import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from revledger.llm import packing
from tests.llm.rows import odd_texts, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_remembered_words_give_the_tokenizer_s_own_ids(tokenizer_file):
    whole, words = Tokenizer.from_file(tokenizer_file), packing.WordTokens(open(tokenizer_file).read(), 1)
    draw = random.Random(4)
    signs = "aAéÉßİΣσς'’sST \t\n\r\x0b\x0c\x1c\x85\xa0 　̧́‍1２½.,-<|>中文한👍🏽\x00"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(3000)] + ["a <|endoftext|>b", "<|ENDOFTEXT|> <|EndOfText|>.", "it's I'LL. you'd, 'S.x", "", " "]
    expected = [[*x.ids, 1] for x in whole.encode_batch(texts, add_special_tokens=False)]
    for group in (texts, texts[:50], [*texts[50:90], "a\x01b \x01"]):
        ids, sizes = words(group)
        got = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
        assert got[:40] == expected[texts.index(group[0]) :][:40] and (group is not texts or got == expected)


def test_capitals_with_accents_give_the_tokenizer_s_own_ids(tokenizer_file):
    # Small h with a line below is one character; the capital has none such.
    texts = ["H\u0331 h\u0331", "aT\u0308.", "É\u0301cole ÷É×", "=\u0338 5\u0331"]
    expected = [[*x.ids, 1] for x in Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)]
    ids, sizes = packing.WordTokens(open(tokenizer_file).read(), 1)(texts)
    assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_a_word_is_tokenised_once_whatever_stands_around_it(tokenizer_file):
    words = packing.WordTokens(open(tokenizer_file).read(), 1)
    words(["tree été 1 & ( ) -"])
    known = len(words.words)
    words(["Tree&été1 (tree)", "\ttree-tree\n"])
    assert len(words.words) == known


def test_sequences_give_back_every_document(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "CHARACTERS", 5000)
    docs = [(n, i, t) for n, (i, t) in enumerate(odd_texts())]
    whole = Tokenizer.from_file(tokenizer_file)
    source = table(spark, [(i, t) for _, i, t in docs])
    pieces = packing.pack_documents(source, tokenizer_file, longest=256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length == len(p.tokens) <= 256 and not p.length & (p.length - 1) for p in pieces)
    expected = sorted((str(i), [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for _, i, t in docs)
    got, now = [], []
    for p in sorted(pieces, key=lambda p: p.sequence_id):  # numbered in reading order
        assert p.start == len(now)
        now += p.tokens
        if len(now) == p.doc_tokens:
            got.append((str(p.doc_id), now))
            now = []
    assert not now and sorted(got) == expected


def test_piece_lengths():
    assert packing.piece_lengths(2048 * 2 + 13, 2048) == [2048, 2048, 8, 4, 1]
    assert packing.piece_lengths(1, 1) == [1]
    for tokens in range(1, 300):
        assert sum(packing.piece_lengths(tokens, 64)) == tokens


def test_empty_table_and_wrong_length(spark, tokenizer_file):
    none = table(spark, []).limit(0)
    assert packing.pack_documents(none, tokenizer_file).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(none, tokenizer_file, longest=100)
