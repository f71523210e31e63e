"""Encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from signalgrade.llm.pieces import decode_pieces, encode_and_decode, encode_pieces, read_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no model")


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(11)
    parts = ["▁", " ", "a", "b", "th", "in", "er", "1", "2", "\n", "é", "ﬁ", "😀", "  ", ".", "the", "x²", "=", "日本", "\t", "Wörter", ",\"", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [None, "", "word " * 20000, "x" * 3000]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pieces = read_pieces(spark, MODEL)
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    ids = df.select("id", encode_pieces(df, pieces).alias("ids"))
    separate = ids.select("id", "ids", decode_pieces(df, pieces).alias("decoded")).collect()
    together = encode_and_decode(df, pieces, ["id"]).collect()
    for row in separate + together:
        want = library.encode(texts[row.id] or "")
        assert row.ids == want and row.decoded == library.decode(want)
    assert df.where("id < 0").select(encode_pieces(df, pieces)).count() == 0
    assert df.limit(1).select(decode_pieces(df, pieces, F.lit(None).cast("array<int>"))).first()[0] == ""
