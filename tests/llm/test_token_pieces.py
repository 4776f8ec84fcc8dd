"""Token ids against the sentencepiece library. All texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from quoteloom.llm import jobs, token_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "   ", "hello   world  ", "▁▁x ▁", "</s> <0x0A> <unk>", "a\0b\n\t", "日本語テキスト 😀", "é" * 50, "a" * 401,
         "the" * 3000, " " * 5000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces():
    with open(MODEL, "rb") as f:
        return token_pieces.Pieces(f.read())


def test_ids_are_the_librarys(pieces, library):
    rng = random.Random(5)
    letters = "etaoin shrdlu  ▁\n\t.,ABCabc123éü日😀-_="
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 900))) for _ in range(500)]
    assert pieces.encode(texts).to_pylist() == library.encode(texts, add_eos=True)


def test_short_and_long_words_merge_alike(pieces):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshr▁", [9] * 9 + [1], k=60)).replace("▁", "") for _ in range(300)]
    assert pieces.merge_words(words) == [pieces.merge_long(w) for w in words]


def test_null_and_empty_texts_have_the_end_only(pieces, library):
    assert pieces.encode([None, ""]).to_pylist() == [[library.eos_id()]] * 2


def test_documents_come_back(spark, documents):
    texts = [*TEXTS, None, "word " * 200_000]
    docs = documents(*texts).withColumnRenamed("n_chars", "ids")
    rows = docs.select("doc_id", token_pieces.encode("text", MODEL).alias("made"))
    back = rows.select("doc_id", token_pieces.decode("made", MODEL).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert docs.limit(0).select(token_pieces.encode("text", MODEL)).count() == 0


def test_digests_of_all_documents(spark, data_dir, library):
    base = f"{data_dir}/odd"

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for r in jobs.documents(spark, base).select("doc_id", "text").collect():
        ids = library.encode(r["text"] or "", add_eos=True)
        want.append((r["doc_id"], len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, jobs.token_digests(spark, base).collect())) == sorted(want)
