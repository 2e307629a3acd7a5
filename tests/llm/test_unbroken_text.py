"""Piece ids of text without spaces against the SentencePiece library, and the round trip of whole documents."""
import os
import random

import numpy as np
import pytest
import sentencepiece

from gymstar.llm import pieces, queries

R = random.Random(5)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
UNBROKEN = {
    "letters": "".join(R.choice(LETTERS) for _ in range(30_000)),
    "two letters": "".join(R.choice("ab") for _ in range(5_000)),
    "one run": "a" * 10_001,
    "runs": "".join(R.choice("=-a#") * R.randint(1, 400) for _ in range(20)),
    "outside the model": "".join(R.choice("日本語😀あいう") for _ in range(3_000)),
    "spaces": " " * 1_001 + "x",
    **{f"{n} characters": "".join(R.choice(LETTERS) for _ in range(n)) for n in (255, 256, 257, 448, 449)},
}


@pytest.mark.parametrize("name", UNBROKEN)
def test_unbroken_text_equals_the_library(name):
    path, text = queries.piece_model(), UNBROKEN[name]
    model = pieces.load_model(path)
    with np.errstate(over="ignore"):
        ids = np.frombuffer(model.encode([text], {})[0], np.int32)
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert model.decode(ids) == text


def test_every_document_is_restored(spark, odd_dir):
    rows = queries.encoded_documents(spark, odd_dir)
    assert rows.where("NOT restored OR restored IS NULL").count() == 0
    assert rows.count() == spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
