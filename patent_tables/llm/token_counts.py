"""Token counts of whole texts under a SentencePiece model.

A huge text is encoded in overlapping chunks, so that memory stays bounded.
Two neighbouring chunks are spliced where both begin a token at the same
character and the model provably cannot join the two sides: where no piece of
the vocabulary holds the two characters side by side, since every merge makes
a piece. This needs a model that leaves characters as they are and spells
unknown ones in bytes; with others, only spaces are such places.
If the overlap has no such place, it is doubled, up to the whole chunk, and
then the chunk is.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import bounded_batches

SPACE = "▁"  # how the pieces write a space


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ChunkedCounter:
    """Counts tokens with a loaded model, in chunks of ``chunk_bytes`` for longer texts."""

    def __init__(self, model: bytes, chunk_bytes: int = 1 << 19, overlap_bytes: int = 1 << 10):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk_bytes, overlap_bytes
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        made = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.exact = made.normalizer_spec.name == "identity" and made.trainer_spec.byte_fallback

    def count(self, texts: list[str]) -> list[int]:
        sizes = [len(t.encode()) for t in texts]
        short = [t for t, size in zip(texts, sizes) if size <= self.chunk]
        counts = iter(map(len, self.model.encode(short, num_threads=1)))
        return [
            next(counts) if size <= self.chunk else self._spliced(t.encode())
            for t, size in zip(texts, sizes)
        ]

    def _starts(self, data: bytes, begin: int, end: int) -> list[int]:
        """Where the tokens of ``data[begin:end]`` start, counted in the whole text."""
        found = self.model.encode(data[begin:end].decode(), return_type="proto")
        return [begin + p.begin for p in found.pieces]

    def _stable(self, data: bytes, at: int) -> bool:
        """Whether no token can cover both the character at ``at`` and the one before."""
        end = at + 1
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        pair = data[_character(data, at - 1) : end].decode().replace(" ", SPACE)
        return pair not in self.joined and (self.exact or pair[1] == SPACE)

    def _spliced(self, data: bytes) -> int:
        total, begin, end, counted = 0, 0, _character(data, self.chunk), 0
        here = self._starts(data, begin, end)
        while end < len(data):
            width, place = self.overlap, None
            while place is None and end - width > begin:
                start, stop = _character(data, end - width), _character(data, end + self.chunk)
                after = self._starts(data, start, stop)
                # What a chunk starts with also holds a space that the model adds.
                first = max(counted, start)
                common = set(here).intersection(after)
                place = max((p for p in common if first < p and self._stable(data, p)), default=None)
                width *= 2
            if place is None:  # the overlap has grown to the whole chunk
                end = _character(data, 2 * end - begin)
                here = self._starts(data, begin, end)
                continue
            total += sum(counted <= p < place for p in here)
            begin, end, counted, here = start, stop, place, after
        return total + sum(p >= counted for p in here)


def _character(data: bytes, at: int) -> int:
    """The start of the character that the byte ``at`` belongs to."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(data))


def count_tokens(
    docs: DataFrame,
    model: bytes,
    id: str = "doc_id",
    text: str = "text",
    limit: int = 4096,
    chunk_bytes: int = 1 << 19,
    overlap_bytes: int = 1 << 10,
) -> DataFrame:
    """Bytes and tokens of each text, and whether it is over ``limit`` tokens.

    One row per input row, repeated ids and null ids included; a null text
    counts as empty, with no tokens. Other columns are not read.
    """

    def count(batches):
        counter = ChunkedCounter(model, chunk_bytes, overlap_bytes)
        for batch in bounded_batches(batches, max_bytes=4 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, counts, pc.greater(counts, limit)],
                names=[id, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text).alias("text")).mapInArrow(
        count, f"`{id}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
