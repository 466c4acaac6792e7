"""Pack documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class
``k``, and a sequence of that class holds exactly ``k`` pieces. A piece's class therefore depends
only on its own length. Each task packs its own partition with one open sequence per class, so no
sort or shuffle is needed.
"""

import os
from collections.abc import Iterator
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.common.text import sanitize_text
from orderloom.llm.common.tokens import ID_TYPE, Encoder
from orderloom.llm.common.workers import share

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_TASK = 1 << 33
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class HarmonicPacker:
    """Online bin packer that consumes documents and yields each sequence once it is complete."""

    def __init__(self, capacity: int, classes: int, max_slack: int):
        self._capacity = capacity
        self._last_class = classes
        self._max_slack = max_slack
        self._open: dict[int, list[Piece]] = {
            size_class: [] for size_class in range(1, classes)
        }
        self._small: list[Piece] = []
        self._room = capacity

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        start = 0
        while start < document.length:
            length = self._next_length(document.length - start)
            piece = document.part(start, start + length)
            size_class = self._capacity // length
            start += length
            if size_class >= self._last_class:
                yield from self._pour(piece)
                continue
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open[size_class]
                self._open[size_class] = []

    def finish(self) -> Iterator[list[Piece]]:
        """Repack and flush the open sequences, so that only the last one is partially filled."""
        for pieces in self._open.values():
            for piece in pieces:
                yield from self._pour(piece)
        if self._small:
            yield self._small

    def _next_length(self, remaining: int) -> int:
        """Return ``remaining`` if it nearly fills its slot, else the next class's slot size."""
        size_class = self._capacity // remaining
        if size_class >= self._last_class:
            return remaining
        if size_class and self._capacity // size_class - remaining <= self._max_slack:
            return remaining
        return self._capacity // (size_class + 1)

    def _pour(self, piece: Piece) -> Iterator[list[Piece]]:
        """Pack a piece with next-fit, the strategy Harmonic uses for its last size class."""
        if piece.length > self._room:
            if self._room > self._max_slack:
                self._small.append(piece.part(0, self._room))
                piece = piece.part(self._room, piece.length)
            yield self._small
            self._small, self._room = [], self._capacity
        self._small.append(piece)
        self._room -= piece.length


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike | None = None,
    *,
    capacity: int = 1024,
    separator_id: int = 0,
    classes: int = 12,
    max_slack: int = 16,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of at most ``capacity`` tokens.

    ``token_ids`` holds the unpadded sequence as little-endian unsigned 32-bit integers. Each
    entry in ``pieces`` has the ``doc_id``, the ``start`` in the document, the ``length``, the
    document's token count (``doc_tokens``) and the ``offset`` in the sequence. ``sequence_id``
    combines the input partition id with a counter. Rows read from a table have a deterministic
    order, so a retried task produces the same sequences for such input.

    A document is encoded as its token ids followed by ``separator_id``, and every token belongs
    to exactly one piece. A piece that would leave more than ``max_slack`` tokens of its slot empty
    is split at the next class's slot size: less slack means less padding and more splits.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR`` and is read only on
    the driver. A special token in the text is encoded as that token's id, as in ``tokenizers``.

    Null or empty text yields only the separator. Long texts span as many sequences as needed.
    Duplicate rows are each packed, null ids are preserved, other columns are ignored, and empty
    input produces no sequences.
    """
    if capacity < 1 or classes < 1 or max_slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and max_slack not negative"
        )
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    broadcast_tokenizer = share(
        docs.sparkSession, Path(path).read_text(encoding="utf-8")
    )
    separator = separator_id.to_bytes(_ID_BYTES, "little")
    input_df = docs.select(id_column, sanitize_text(text), F.spark_partition_id())
    schema = StructType.fromDDL(
        "sequence_id long, token_ids binary, pieces array<struct<"
        f"doc_id {input_df.dtypes[0][1]}, start long, length long, doc_tokens long, offset long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[Piece]]]:
        packer, encoder, partition = (
            HarmonicPacker(capacity, classes, max_slack),
            None,
            0,
        )
        for batch in batches:
            encoder = encoder or Encoder(broadcast_tokenizer.value)
            doc_ids, texts, partitions = batch.columns
            encoded = encoder.encode(texts)
            for doc_id, partition, ids in zip(
                doc_ids.to_pylist(), partitions.to_pylist(), encoded
            ):
                document = Piece(doc_id, len(ids) // _ID_BYTES + 1, 0, ids + separator)
                yield from ((partition, pieces) for pieces in packer.add(document))
        yield from ((partition, pieces) for pieces in packer.finish())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_rows = (
            _build_sequence_row(partition * _SEQUENCES_PER_TASK + index, pieces)
            for index, (partition, pieces) in enumerate(iter_sequences(batches))
        )
        while batch_rows := list(
            islice(sequence_rows, _TOKENS_PER_BATCH // capacity + 1)
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return input_df.toDF("doc_id", "text", "partition").mapInArrow(
        pack_partition, schema
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_start = F.col("offset") * _ID_BYTES + 1
    byte_length = F.col("length") * _ID_BYTES
    piece_token_ids = F.substring(
        "token_ids", byte_start.cast("int"), byte_length.cast("int")
    )
    return pieces.withColumn("token_ids", piece_token_ids)
