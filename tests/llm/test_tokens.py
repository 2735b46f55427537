"""Token files, counts and packing against the tokenizers library. All texts are made up."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerframe.llm.packing import pack
from ledgerframe.llm.token_counts import TokenCounter, token_count
from ledgerframe.llm.token_files import read_token_files, token_file_index, write_token_files
from ledgerframe.llm.token_ids import Encoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
TEXTS = ["", " ", "\n\n \t x", "Don't  we'll I'M", "aaaaaaaaaaaaa aaaa", "naïve Straße 東京 　 🙂🙂", "a b c",
         "<|endoftext|> in a text <|endoftext|>", "x" * 3000, "1234567 12.5% ###$$$", " lead", "trail ", "\x1c\x85é ß",
         "it's 'tis ''s", "word " * 5000, "á combining", "\x00\x01", "ĠĠ Ċ", "A_b__c  _ d²½"]


def library(path, texts):
    return [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def random_texts(n):
    rng = random.Random(3)
    signs = "abcdefgh ABé東 \n\t.,'!s-t1290_ 🙂　"
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_are_those_of_the_library(path):
    texts = TEXTS + random_texts(1500)
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(path)(texts)]
    assert got == library(path, texts)


def test_known_and_new_stretches_meet_in_one_text():
    texts = ["ab cd ef", None, "", "ab new cd", "<|endoftext|> ab", "cd ab"]
    encode = Encoder(BYTES)
    encode(["ab cd", "cd ab ef"])
    got = [np.frombuffer(x, "<u4").tolist() for x in encode(texts)]
    assert got == library(BYTES, [t or "" for t in texts])


def test_stretches_met_first_stay_known():
    """Frequent stretches come early, so they are not encoded again when the memory is full."""
    encode = Encoder(BYTES, remember=10)
    encode(["one two three four"])
    texts = [f"one w{i}a w{i}b\n\nw{i}c two" for i in range(20)]
    for text in texts:
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == library(BYTES, [text])[0]
        assert {"one", " two", " three", " four"} <= encode.known.keys()


def test_counts_are_those_of_the_library(spark):
    texts = TEXTS + random_texts(1500)
    assert TokenCounter(BYTES).counts(texts + [None]) == [*map(len, library(BYTES, texts)), 0]
    rows = spark.createDataFrame([("ab c",), (None,)], "text string").select(token_count(BYTES)("text")).collect()
    assert [r[0] for r in rows] == [len(library(BYTES, ["ab c"])[0]), 0]


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(WORDS)


def test_counts_of_very_long_words():
    """Letters at random, rows of one letter that start in different ways, and repeated syllables."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("etaoinshrdlu", k=160_000)), "".join(rng.choices("abcxyz東é", k=20_000))]
    texts += ["".join(rng.choice("ahoxs") * rng.choice([1, 2, 3, 50, 700]) for _ in range(200)) for _ in range(20)]
    texts += [start + "a" * n + "b" for start in ("", "b", "th", "é") for n in (500, 1001, 5002)]
    texts += ["".join(rng.choices(["tion", "er", "ing", "-", "=", "=="], k=5000)) for _ in range(5)]
    begun = time.monotonic()
    assert TokenCounter(BYTES).counts(texts) == [*map(len, library(BYTES, texts))]
    assert time.monotonic() - begun < 40


def test_files_give_back_the_ids_in_order(spark, tmp_path):
    texts = dict(enumerate(TEXTS, 5)) | {2: None}
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in texts.items()],
                                 "doc_id long, text string, n_tokens int, ids string")
    write_token_files(docs, BYTES, str(tmp_path / "ids"))
    stored = read_token_files(spark, str(tmp_path / "ids"))
    ids = dict(zip(texts, library(BYTES, [t or "" for t in texts.values()])))
    assert {r.doc_id: r.ids for r in stored.collect()} == {i: x + [0] for i, x in ids.items()}
    at = 0
    for r in token_file_index(stored).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens) == (at, len(ids[r.doc_id]) + 1)
        at += r.n_tokens


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, BYTES, str(tmp_path / "ids"))
    assert token_file_index(read_token_files(spark, str(tmp_path / "ids"))).count() == 0
    assert pack(none, WORDS, end_id=2).count() == 0


def test_packed_pieces_hold_every_id_once(spark):
    texts = dict(enumerate(TEXTS + random_texts(200))) | {900: None}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, length int")
    ids = {i: x + [2] for i, x in zip(texts, library(WORDS, [t or "" for t in texts.values()]))}
    rows = pack(docs.repartition(3), WORDS, end_id=2, capacity=64, windows=4).orderBy("doc_id", "start").collect()
    back, sequences = {i: [] for i in ids}, {}
    for r in rows:
        assert r.start == len(back[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id])
        back[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert back == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
