"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

A byte-pair model is compiled into three stages that are composed with each input: the
normaliser (spaces become the visible mark U+2581, with one before the text), the lexicon (an
arc for every piece), and byte fallback (arcs that spell an unknown character in bytes).  In the
tropical semiring an arc after another weighs nothing when byte-pair merging of the two joined
pieces leaves exactly these two, and infinitely much otherwise.  Byte-pair merging gives every
prefix of an input one segmentation, all of whose neighbours pass this test, so a single path
of finite weight is left at every position: the encoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalgrade.llm.text import blocks, span_hashes, utf8
from signalgrade.llm.workers import workers

MARK = "▁"
INFINITE = float("inf")
#: Runs and pairs of pieces that a worker remembers between texts, at most: some 40 MB.
CACHED_RUNS = 600_000
CACHED_PAIRS = 250_000
#: Kinds of characters between which texts are cut into runs.
SPACE, CONTROL, LETTER, OTHER = range(4)
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[0x20] = SPACE
_KINDS[[0x09, 0x0A]] = CONTROL
# The Latin letters from U+00C0 to U+024F begin with the bytes C3 to C9.
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)]] = LETTER
#: What counts as what, from short runs to whole texts; the first that cuts no piece is used.
CUTS = ((SPACE, CONTROL, LETTER, OTHER), (SPACE, CONTROL, OTHER, OTHER), (SPACE, OTHER, OTHER, OTHER), (OTHER,) * 4)


def cut_runs(data: np.ndarray, ends: np.ndarray, cut: tuple[int, ...]) -> np.ndarray:
    """First byte of every run in texts whose bytes end at ``ends``.

    Spaces belong to the run of letters or other characters after them; control characters stand alone.
    """
    first = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _KINDS[data[first]]
    wide = np.flatnonzero(data[first] == 0xC9)
    kind[wide[data[first[wide] + 1] >= 0x90]] = OTHER
    kind = np.array(cut, np.uint8)[kind]
    before = np.concatenate(([CONTROL], kind[:-1])).astype(np.uint8)
    starts = (kind == CONTROL) | (kind != before) & (before != SPACE)
    starts[np.searchsorted(first, ends[:-1][ends[:-1] < ends[1:]])] = True
    return first[starts]


@dataclass
class PieceTransducer:
    """Compiled model: arcs by piece, where the last merge of each piece joins its two parts, and
    what each id spells."""

    arcs: dict[str, int]
    ranks: dict[str, int]
    seams: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown: int
    spelled: pa.Array
    prefix: bool
    squeeze: bool
    _suffixes: dict = field(default_factory=dict, repr=False)
    _weights: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        for piece in self.arcs:
            self._suffixes.update((piece[i:], -1) for i in range(1, len(piece)) if piece[i:] not in self._suffixes)
            self._suffixes[piece] = self.arcs[piece]
        #: Cuts texts where no piece reaches across, so each run has its own shortest path.
        data, ends = utf8(pa.array([p.replace(MARK, " ") for p in self.arcs], pa.string()))
        self._cut = next(c for c in CUTS if len(cut_runs(data, ends, c)) == np.count_nonzero(np.diff(ends)))
        self._forget()

    def _forget(self) -> None:
        """Start with no known runs: their hashes in order, the number of each, and their ids by number."""
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Texts as the model sees them, but with plain spaces for the visible marks."""
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        if self.squeeze:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " +", " ")
        return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")) if self.prefix else texts

    def _edge(self, piece: str, at_end: bool) -> list[tuple[str, float]]:
        """What stands at one edge of a piece while it is being built, each with the rank of the merge that ends it."""
        stages, until = [], INFINITE
        while piece:
            stages.append((piece, until))
            until, seam = self.ranks.get(piece, INFINITE), self.seams.get(piece, 0)
            piece = piece[seam:] if at_end and seam else piece[:seam]
        return stages

    def weight(self, left: str, right: str) -> float:
        """Weight of the arc ``right`` after the arc ``left``: 0 or infinite.

        It is infinite when some merge across the seam comes before the merges that build the
        two pieces; among equal merges the leftmost comes first.
        """
        ranks, rights = self.ranks, self._edge(right, False)
        for a, until_a in self._edge(left, True):
            for b, until_b in rights:
                rank = ranks.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return INFINITE
        return 0.0

    def shortest_paths(self, runs: list[str]) -> Iterator[list[int]]:
        """Ids along the path of least weight through each run.

        The path to a position depends on nothing after it, so a run takes over what it shares
        with the beginning of the one before.  Sorted runs share most.
        """
        arcs, known, unknown = self._suffixes, self._weights, self.unknown
        before, last, since = "", [-1], [0]  # for each position, the arc that ends there and its start
        for run in runs:
            same = 0
            for a, b in zip(before, run):
                if a != b:
                    break
                same += 1
            before = run
            del last[same + 1:], since[same + 1:]
            for end in range(same + 1, len(run) + 1):
                start, found, origin = end - 1, -1, end - 1
                arc = arcs.get(run[start:end])
                if arc is None:
                    found = unknown
                while arc is not None:
                    if arc >= 0:
                        left = last[start]
                        weight = 0.0
                        if left >= 0 and left != unknown:
                            weight = known.get((left << 32) + arc)
                            if weight is None:
                                weight = known[(left << 32) + arc] = self.weight(run[since[start]:start], run[start:end])
                        if weight == 0.0:
                            found, origin = arc, start
                            break
                    if not start:
                        break
                    start -= 1
                    arc = arcs.get(run[start:end])
                last.append(found)
                since.append(origin)
            ids, end = [], len(run)
            while end:
                start = since[end]
                if last[end] == unknown and self.byte_ids:
                    ids.extend(self.byte_ids[b] for b in reversed(run[start:end].encode("utf-8", "surrogatepass")))
                else:
                    ids.append(last[end])
                end = start
            yield ids[::-1]

    def _learn(self, hashes: np.ndarray, runs: list[str]) -> None:
        """Remember the ids of new runs."""
        if len(self._hashes) + len(runs) > CACHED_RUNS:
            self._forget()
        if len(self._weights) > CACHED_PAIRS:
            self._weights.clear()
        order = sorted(range(len(runs)), key=runs.__getitem__)
        paths = list(self.shortest_paths([runs[i] for i in order]))
        numbers = np.arange(len(runs)) + len(self._hashes)
        place = np.searchsorted(self._hashes, hashes[order])
        self._hashes, self._numbers = np.insert(self._hashes, place, hashes[order]), np.insert(self._numbers, place, numbers)
        sort = np.argsort(self._hashes, kind="stable")
        self._hashes, self._numbers = self._hashes[sort], self._numbers[sort]
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(paths), np.int32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(p) for p in paths])])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of runs by hash, and which of them are known."""
        at = np.searchsorted(self._hashes, hashes)
        at[at == len(self._hashes)] = 0
        known = self._hashes[at] == hashes if len(self._hashes) else np.zeros(len(hashes), bool)
        return (self._numbers[at] if len(self._hashes) else at), known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, one after another, and where each text's ids end.

        Each distinct run is looked up once, whatever the number of its occurrences.
        """
        data, ends = utf8(self.normalise(texts))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        first = cut_runs(data, ends, self._cut)
        stop = np.append(first[1:], len(data))
        hashes, at, run = np.unique(span_hashes(data, first, stop), return_index=True, return_inverse=True)
        numbers, known = self._find(hashes)
        if not known.all():
            if len(self._hashes) + np.count_nonzero(~known) > CACHED_RUNS:
                known[:] = False  # all runs of this block are learned anew
            content, new = data.tobytes(), at[~known]
            self._learn(hashes[~known], [content[a:b].decode("utf-8", "surrogatepass").replace(" ", MARK)
                                         for a, b in zip(first[new].tolist(), stop[new].tolist())])
            numbers, _ = self._find(hashes)
        number = numbers[run]
        size = self._ends[number + 1] - self._ends[number]
        until = np.cumsum(size)
        ids = self._ids[np.repeat(self._ends[number] - until + size, size) + np.arange(until[-1])]
        return ids, np.append(0, until)[np.searchsorted(first, ends)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts that runs of ids spell; ``ends`` tells where each text's ids end."""
        spelled = self.spelled.take(pa.array(ids))
        _, offsets, data = spelled.buffers()
        places = np.frombuffer(offsets, np.int64)[spelled.offset:spelled.offset + len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
        joined = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(places[ends].copy()), data])
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:  # bytes that form no character
            texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.large_string())
        if self.prefix:
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return texts.cast(pa.string())


def _merges(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that byte-pair merging joins last to build ``piece``; None if it never does."""
    parts, halves = list(piece), None
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, INFINITE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == INFINITE:
            return None
        halves = (parts[at], parts[at + 1])
        parts[at:at + 2] = ["".join(halves)]
    return halves


def compile_pieces(model: bytes) -> PieceTransducer:
    """Compile the bytes of a SentencePiece byte-pair model that normalises nothing but spaces.

    Other model types and normalisers raise ``ValueError``.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb2
    proto = pb2.ModelProto()
    proto.ParseFromString(model)
    rules = proto.normalizer_spec
    if proto.trainer_spec.model_type != pb2.TrainerSpec.BPE or rules.precompiled_charsmap or not rules.escape_whitespaces:
        raise ValueError("only byte-pair models with the identity normaliser can be compiled")
    kinds = pb2.ModelProto.SentencePiece
    arcs, scores, byte_ids, spelled, unknown = {}, {}, {}, [], 0
    for i, piece in enumerate(proto.pieces):
        if piece.type == kinds.BYTE:
            byte_ids[int(piece.piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece.piece[1:-1], 16)]))
        elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
            arcs[piece.piece], scores[piece.piece] = i, piece.score
            spelled.append(piece.piece.replace(MARK, " ").encode())
        else:
            unknown = i if piece.type == kinds.UNKNOWN else unknown
            spelled.append(proto.trainer_spec.unk_surface.encode() if piece.type == kinds.UNKNOWN else b"")
    ranks = {piece: i for i, piece in enumerate(sorted(scores, key=lambda p: -scores[p]))}
    halves = {p: _merges(p, ranks) for p in arcs}
    reached = {p: i for p, i in arcs.items() if len(p) == 1 or halves[p]}
    seams = {p: len(parts[0]) for p, parts in halves.items() if parts}
    return PieceTransducer(reached, ranks, seams, tuple(byte_ids[b] for b in range(256)) if len(byte_ids) == 256 else (),
                           unknown, pa.array(spelled, pa.large_binary()), rules.add_dummy_prefix, rules.remove_extra_whitespaces)


def read_pieces(spark: SparkSession, path: str) -> PieceTransducer:
    """Compile the model file at ``path``, on the local disk of the driver or any store Spark reads."""
    try:
        with open(path, "rb") as file:
            return compile_pieces(file.read())
    except FileNotFoundError:
        return compile_pieces(spark.read.format("binaryFile").load(path).first()["content"])


def _id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def encode_pieces(df: DataFrame, pieces: PieceTransducer, text: str = "text") -> Column:
    """Array of piece ids for each text of ``df``; null and empty texts give an empty array."""
    shared = workers(df).broadcast(pieces)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        out = [_id_lists(*shared.value.encode(part)) for part in blocks(texts)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return encode(F.col(text).cast("string"))


def encode_and_decode(df: DataFrame, pieces: PieceTransducer, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``df`` with ``ids`` as from ``encode_pieces`` and ``decoded``, the text that they spell.

    Both come from one Python worker, which holds the transducer once and hands on a few
    megabytes at a time.
    """
    shared = workers(df).broadcast(pieces)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in blocks(batch.column(len(keep))):
                ids, ends = shared.value.encode(part)
                kept = [column.slice(at, len(part)) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, _id_lists(ids, ends), shared.value.decode(ids, ends)], [*keep, "ids", "decoded"])
                at += len(part)

    rows = df.select(*keep, F.col(text).cast("string").alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(convert, schema)


def decode_pieces(df: DataFrame, pieces: PieceTransducer, ids: str | Column = "ids") -> Column:
    """Text for each array of piece ids; a null array gives an empty text."""
    shared = workers(df).broadcast(pieces)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        return shared.value.decode(pc.list_flatten(lists).to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes)))

    return decode(ids)
