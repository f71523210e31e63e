"""Fill-in-the-middle training texts, arranged and restored with a piece table.

A document is never edited.  It is a list of descriptors, each a range of one of two immutable
buffers: the text, and the marks that introduce a part.  Cutting splits a descriptor in place,
an arrangement permutes the parts and puts a mark before each, and the inverse permutation puts
them back.  Digests read the ranges one after another, without joining them first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.text import NOT_WHITE, blocks, spans, utf8
from signalgrade.llm.workers import workers

#: Marks before the prefix, the middle and the suffix.
MARKS = ("<P>", "<M>", "<S>")
#: Order in which the parts prefix (0), middle (1) and suffix (2) are written.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"

Piece = tuple[int, int, int]  # buffer, first byte, end


class PieceTable:
    """A document as ranges over its text and the marks."""

    def __init__(self, text: memoryview, marks: Sequence[bytes]):
        self.buffers = (text, memoryview(b"".join(marks)))
        self.pieces: list[Piece] = [(0, 0, len(text))]
        ends = [0, *np.cumsum([len(m) for m in marks]).tolist()]
        self._marks = [(1, a, b) for a, b in pairwise(ends)]

    def cut(self, offsets: Sequence[int]) -> None:
        """Split the text at ascending byte ``offsets``."""
        self.pieces = [(0, a, b) for a, b in pairwise([0, *offsets, len(self.buffers[0])])]

    def arrange(self, order: Sequence[int]) -> None:
        """Write the parts in ``order``, each after its mark."""
        self.pieces = [piece for part in order for piece in (self._marks[part], self.pieces[part])]

    def restore(self, order: Sequence[int]) -> None:
        """Undo ``arrange`` for a text that holds an arrangement: drop the marks, put the parts back."""
        text, at, parts = bytes(self.buffers[0]), 0, []
        for part in order:
            mark = bytes(self.buffers[1][self._marks[part][1]:self._marks[part][2]])
            found = text.index(mark, at)
            if parts:
                parts[-1] = (0, at, found)
            at = found + len(mark)
            parts.append((0, at, len(text)))
        self.pieces = [parts[order.index(part)] for part in range(len(order))]

    def _ranges(self) -> list[memoryview]:
        return [self.buffers[b][start:stop] for b, start, stop in self.pieces]

    def digest(self) -> str:
        """SHA-256 of the document, in hexadecimal."""
        state = hashlib.sha256()
        for part in self._ranges():
            state.update(part)
        return state.hexdigest()

    def join(self) -> bytes:
        return b"".join(self._ranges())


def _checked(marks: Sequence[str]) -> list[bytes]:
    """Marks as bytes; their places in a text are only certain if none overlaps another."""
    out = [m.encode() for m in marks]
    clash = any(a[-i:] == b[:i] for a in out for b in out for i in range(1, min(len(a), len(b)) + (a is not b)))
    if len(out) != 3 or not all(out) or clash or any(a in b for a in out for b in out if a is not b):
        raise ValueError("three marks are needed, none empty and none overlapping another")
    return out


def _draws(key: str, seed: int) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on nothing but the key and the seed."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


_ARRANGED = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string, sha256: string>"


def fill_in_middle(df: DataFrame, key: str, text: str = "text", rate: int = 50, suffix_first: int = 80,
                   seed: int = 42, marks: Sequence[str] = MARKS) -> Column:
    """Arrange ``rate`` percent of the texts so that their middle comes last.

    A text is cut between its ``n`` units: words with the white space before them, and white
    space at the end.  Two cuts, drawn from the row's ``key``, leave a prefix, a middle and a
    suffix, any of which may be empty.  ``form`` is ``spm`` (suffix, prefix, middle) for
    ``suffix_first`` percent of the arranged texts, else ``psm``; other texts stay ``plain``,
    with null ``prefix_chars`` and ``middle_chars``, among them empty ones and those that
    hold a mark.  ``sha256`` is the digest of ``output``.  Null texts count as empty and a null
    key as an empty one; rows with equal keys are cut by the same draws.
    """
    marked = _checked(marks)
    workers(df)

    def arranged(key: str, text: np.ndarray, ends: np.ndarray) -> tuple:
        """One row of the result; ``ends`` are the ends of the text's words."""
        units = [0, *ends.tolist(), *([len(text)] if len(text) > (ends[-1] if len(ends) else 0) else [])]
        n = len(units) - 1
        table = PieceTable(memoryview(text), marked)
        first, second, chosen, form = _draws(key, seed)
        content = text.tobytes()
        if not n or chosen % 100 >= rate or any(m in content for m in marked):
            return n, PLAIN, None, None, content, table.digest()
        form = "spm" if form % 100 < suffix_first else "psm"
        a, b = sorted(units[draw % (n + 1)] for draw in (first, second))
        table.cut((a, b))
        table.arrange(ORDERS[form])
        return n, form, _characters(text[:a]), _characters(text[a:b]), table.join(), table.digest()

    @F.arrow_udf(_ARRANGED)
    def arrange(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows, names = [], iter(keys.fill_null("").to_pylist())
        for part in blocks(texts):
            data, ends = utf8(part)
            first, stop = spans(data, ends, NOT_WHITE[data]) if len(data) else (ends[:0], ends[:0])
            words = np.searchsorted(first, ends)
            for i in range(len(part)):
                a, b = ends[i], ends[i + 1]
                rows.append(arranged(next(names), data[a:b], stop[words[i]:words[i + 1]] - a))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
        arrays[4] = arrays[4].cast(pa.string())
        return pa.StructArray.from_arrays(arrays, ["n", "form", "prefix_chars", "middle_chars", "output", "sha256"])

    return arrange(F.col(key).cast("string"), F.col(text).cast("string"))


def restore_text(df: DataFrame, output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """Struct of the original ``text`` and its ``sha256``, from an arranged text and its form.

    Null and plain texts are returned as they are, null as an empty text.
    """
    marked = _checked(marks)
    workers(df)

    @F.arrow_udf("struct<text: string, sha256: string>")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts, digests = [], []
        for text, form in zip(outputs, forms.to_pylist()):
            table = PieceTable(memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b""), marked)
            if form in ORDERS:
                table.restore(ORDERS[form])
            texts.append(table.join())
            digests.append(table.digest())
        return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                                          ["text", "sha256"])

    return restore(output, form)
