import os

import numpy as np
import pytest
import sentencepiece

from tidewatch.llm import sentencepiece as words

TEXTS = [
    "Hello  world ", " lead", "", None, " ", "   ", "\ta\n\nb", "a▁b ▁ c", "ﬁ é 漢字 🙂🙂", "\x00x <s> </s> <unk>",
    "x" * 50_000, "ab " * 40_000, "same words same words", "trailing\n ", "    nbsp",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([(i, t, b"old", "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids binary, lang string")
    for row in words.encode_texts(docs, model_path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)
        assert row.lang == "kept"


def test_table_starts_anew_when_full(model_path, monkeypatch):
    monkeypatch.setattr(words, "TABLE_WORDS", 3)
    with open(model_path, "rb") as file:
        table = words.WordTable(file.read())
    once, again = table.encode(["a b c d e", "f g", "a b c d e"])[0][::2]
    assert once == again


def test_empty_table(spark, model_path):
    assert words.encode_texts(spark.createDataFrame([], "doc_id long, text string"), model_path).collect() == []
