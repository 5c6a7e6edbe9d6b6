"""Fast encoding of many words with a word-level byte-pair tokenizer.

The tokenizer drops white space and ends every word piece with ``</w>``, so a
text's ids are those of its words in turn and each distinct word of a batch is
encoded once. Words of ASCII and Latin-1 characters are split by the
tokenizer's own pattern and merged by tiktoken, which gives the same ids about
ten times faster; all others, and those that may hold a special token, go
through the tokenizer itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import Words

END = "\x00"  # stands for </w>; words that hold it are left to the tokenizer
PLAIN = r"^[!-~¡-ÿ]*$"
PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the characters
    from U+0100 on for the other bytes in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes distinct words with the tokenizer in ``definition`` (a tokenizers JSON file)."""

    def __init__(self, definition: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        letters, ranks = _byte_letters(), {}
        for piece, rank in json.loads(definition)["model"]["vocab"].items():
            if not piece.startswith("<|"):
                body = piece.removesuffix("</w>")
                end = END.encode() if body != piece else b""
                ranks[bytes(letters[c] for c in body) + end] = rank
        self.merger = tiktoken.Encoding(
            "words", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={}
        )
        self.is_end = np.zeros(max(ranks.values()) + 1, bool)
        self.is_end[[r for piece, r in ranks.items() if piece.endswith(END.encode()) and len(piece) > 1]] = True

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``starts, ids``: word ``i`` has the ids ``ids[starts[i]:starts[i + 1]]``."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN), pc.invert(pc.match_substring(words, "<|")))
        plain = plain.to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(words), np.int64)
        marked = pc.replace_substring_regex(pc.utf8_lower(words.filter(pa.array(plain))), PIECES, "\\1" + END)
        fast = np.array(self.merger.encode_ordinary("".join(marked.to_pylist())), np.uint32)
        # A word ends where all of its pieces have ended.
        pieces = np.cumsum(pc.count_substring(marked, END).to_numpy(zero_copy_only=False))
        ends = np.concatenate([[0], np.flatnonzero(self.is_end[fast]) + 1])[pieces] if len(marked) else pieces
        sizes[plain] = np.diff(ends, prepend=0)
        rest = self.tokenizer.encode_batch(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        sizes[~plain] = [len(e.ids) for e in rest]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(starts[-1], np.uint32)
        from_fast = np.repeat(plain, sizes)
        ids[from_fast] = fast
        ids[~from_fast] = [i for e in rest for i in e.ids]
        return starts, ids

    def encode_rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """``starts, ids`` of whole rows."""
        starts, ids = self.encode(words.vocabulary)
        sizes = np.diff(starts)
        ends = np.concatenate([[0], np.cumsum(sizes[words.codes])])
        shift = np.repeat(starts[words.codes] - ends[:-1], sizes[words.codes])
        return ends[words.starts], ids[shift + np.arange(ends[-1])]
