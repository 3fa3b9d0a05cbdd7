"""Piece ids against the sentencepiece library, scores against a plain search, and texts that come back."""

from __future__ import annotations

import math
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cumulus.llm import pieces
from texts import frame, odd_rows

PARTS = [
    " ", " ", "  ", " " * 27, "\n", "\t", "\x00", "a", "aa", "the", "The", "ing", "er", "in", "on", "tion", "é", "東京", "😀",
    "1", "12", ".", "...", "--", pieces.SPACE, "<s>", "</s>", "<unk>", "<0x0A>",
]


@pytest.fixture(scope="module")
def merging():
    with open(pieces.default_model(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def unigram(merging):
    """The same pieces with made-up scores, in steps of 1/64 so that sums are exact in single precision."""
    model = sentencepiece_model_pb2.ModelProto.FromString(merging)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for rank, piece in enumerate((p for p in model.pieces if p.type == p.NORMAL), 2):
        piece.score = -round(64 * math.log(rank)) / 64
    return model.SerializeToString()


def slow_score(coder, word):
    best = [0.0]
    for end in range(1, len(word) + 1):
        found = [best[s] + coder.scores[word[s:end]][0] for s in range(end) if word[s:end] in coder.scores]
        best.append(max([*found, best[end - 1] + min(v for v, _ in coder.scores.values()) - pieces.UNKNOWN_PENALTY]))
    return best[-1]


@pytest.mark.parametrize("kind", ["merging", "unigram"])
def test_ids_are_those_of_the_library(kind, request):
    model = request.getfixturevalue(kind)
    library, coder, rng = SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(20_000)]
    texts += ["".join(rng.choices("etaoinshr ", k=200)) for _ in range(500)] + [t or "" for _, t in odd_rows()]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode(text), repr(text[:100])


def test_segmentation_has_the_best_score(unigram):
    coder, rng = pieces.PieceCoder(unigram), random.Random(2)
    by_id = {i: score for score, i in coder.scores.values()}
    for _ in range(150):
        word = "".join(rng.choices("etaoinshr", k=rng.randrange(1, 14)))
        ids = coder.encode([word])[0].tolist()
        assert sum(by_id[i] for i in ids) == pytest.approx(slow_score(coder, pieces.SPACE + word))


def test_texts_come_back(spark):
    model = pieces.default_model()
    rows = odd_rows()
    got = pieces.decode_texts(pieces.encode_texts(frame(spark, rows), model), model).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.decoded == (r.text or "")
    assert pieces.encode_texts(frame(spark, []), model).count() == 0
