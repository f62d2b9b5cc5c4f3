"""SentencePiece encoding and decoding by a table of distinct words.

Pieces of a model with whitespace markers start at a marker and never run across the next
one, so every marked word is segmented on its own.  Each task keeps a table of the distinct
words it has met with their ids and decoded text, segments only new words, and joins the
results back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.arrow import slices, tidied
from tidewatch.session import ship_package

#: The model file in a folder of tokenizers.
MODEL = "piece_bpe_32k.model"

MARKER = "▁"

#: A space that ends a word; further spaces belong to the next word.
WORD_END = re.compile(r"(?<=[^ ]) ")

#: Distinct words that a task keeps; the table starts anew when it is full.
TABLE_WORDS = 100_000


class WordTable:
    """Distinct marked words with their packed ids and decoded text."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in vocabulary):
            raise ValueError("pieces of this model cross whitespace markers, so words can't be encoded alone")
        self.first = self.packed([self.pieces.bos_id()])
        self.last = self.packed([self.pieces.eos_id()])
        self.words: dict[str, tuple[bytes, str]] = {}

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def add(self, words: set[str]) -> None:
        """Segment the words that the table lacks; afterwards it holds them all."""
        if len(self.words) > TABLE_WORDS:
            self.words.clear()
        new = [word for word in words if word not in self.words]
        lead = self.pieces.encode("a")
        encoded = self.pieces.encode(new, num_threads=1)
        if "" in new:  # a space at the end of a text is a marker alone
            encoded[new.index("")] = [self.pieces.piece_to_id(MARKER)]
        # decoding drops a text's first space, so each word is decoded behind another one
        decoded = self.pieces.decode([lead + ids for ids in encoded], num_threads=1)
        start = len(self.pieces.decode(lead))
        for word, ids, text in zip(new, encoded, decoded, strict=True):
            self.words[word] = b"".join([i.to_bytes(4, "little") for i in ids]), text[start:]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed ids with begin and end, and the decoded text, of every text."""
        split = []
        for text in texts:
            text = text.replace(MARKER, " ")
            split.append([] if not text else WORD_END.split(text) if "  " in text or text[0] == " " else text.split(" "))
        ids, decoded = [], []
        for words in split:
            distinct = set(words)
            if not distinct <= self.words.keys():
                self.add(distinct)
            found = [self.words[word] for word in words]
            ids.append(b"".join([self.first, *[x[0] for x in found], self.last]))
            decoded.append("".join([x[1] for x in found])[1:])
        return ids, decoded


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``decoded`` to every row, for the whole text.

    ``piece_ids`` holds the ids that the model gives, with begin and end ids, packed as
    little-endian unsigned 32-bit integers; ``decoded`` is what the model decodes them to.  Null
    and empty texts have the begin and end id only and decode to an empty text.  Input columns of
    these two names are replaced; all others are kept, repeated rows too.  ``model_path`` is read
    by the driver.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("piece_ids", "decoded")
    at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        for batch in batches:
            for part in slices(batch, at):
                ids, decoded = table.encode([text or "" for text in part.column(at).to_pylist()])
                columns = [*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "piece_ids", "decoded"])

    schema = T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(tidied(encode), schema)


def document_ids(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per document, the number and digest of its ids and the digest of the decoded text.

    The model defaults to ``MODEL`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model_path).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
