"""SentencePiece ids of whole texts through a table of distinct chunks.

No piece of the vocabulary continues past a whitespace marker into the next
word, so a text can be cut before every run of markers and each chunk encoded
by itself.  A batch of texts encodes each distinct chunk once and joins the
results back in text order, which gives exactly the ids of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"


class ChunkCodec:
    """Encodes texts by distinct chunks; the table is started anew at ``max_chunks`` entries to bound memory."""

    def __init__(self, model: bytes, max_chunks: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.table: dict[str, tuple[str, int, str]] = {}
        self.max_chunks = max_chunks
        if any(MARK in self.pieces.id_to_piece(i).lstrip(MARK) for i in range(self.pieces.get_piece_size())):
            raise ValueError("this vocabulary has pieces that cross a whitespace marker")
        if self.pieces.encode(" ﬁ  ", out_type=str) != self.pieces.encode(f"{MARK}ﬁ {MARK}", out_type=str):
            raise ValueError("this model rewrites texts before encoding them")

    def _add(self, chunks: list[str]) -> None:
        """Chunks start with a marker; the library puts one in front of what it encodes, so one is taken off."""
        for chunk, ids in zip(chunks, self.pieces.encode([c[1:] for c in chunks], num_threads=1)):
            if chunk == MARK:
                ids = [self.pieces.piece_to_id(MARK)]
            self.table[chunk] = (",".join(map(str, ids)), len(ids), " " + self.pieces.decode(ids))

    def __call__(self, text: str | None) -> tuple[str, int, str]:
        """Ids joined by commas, their number, and the decoded text."""
        if not text:
            return "", 0, ""
        chunks = re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))
        if len(self.table) > self.max_chunks:
            self.table.clear()
        if new := [c for c in dict.fromkeys(chunks) if c not in self.table]:
            self._add(new)
        ids, counts, decoded = zip(*map(self.table.__getitem__, chunks))
        return ",".join(ids), sum(counts), "".join(decoded)[1:]


def encode_texts(docs: DataFrame, model_path: str, finish: Callable[[str, int, str], tuple],
                 schema: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and return ``doc_id`` with the columns of ``schema``.

    ``finish`` turns (ids joined by commas, number of ids, decoded text) into
    the values of those columns inside the task, so that only what the caller
    wants leaves it.  A null or empty text has no ids.  ``model_path`` is read
    once, where the job is submitted.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in schema.split(",")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = ChunkCodec(model.value)
        for batch in batches:
            made = pd.DataFrame([finish(*codec(t)) for t in batch["text"]], columns=names)
            made.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield made

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, f"doc_id long, {schema}")


def token_ids(docs: DataFrame, model_path: str, **columns: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every text."""
    return encode_texts(docs, model_path, lambda ids, n, decoded: ([int(i) for i in ids.split(",") if i], decoded),
                        "ids array<int>, decoded string", **columns)


def token_digests(docs: DataFrame, model_path: str, **columns: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text, for comparing two encodings cheaply."""
    import hashlib

    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return encode_texts(docs, model_path, lambda ids, n, decoded: (n, digest(ids), digest(decoded)),
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", **columns)
