"""SentencePiece encoding as a best-path (Viterbi) search over a max-plus lattice.

In a unigram model, a piece's weight is its log probability. In a BPE model every piece has
weight -1, and may follow another only if BPE-merging their concatenation yields exactly those
two pieces. Exactly one path through a text satisfies this constraint, and it equals the BPE
output; see Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).

All paths pass through every *split point*: a position between two characters that are never
adjacent in any piece. The *units* between split points are encoded independently and cached,
since they recur.
"""

import math
import struct
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from airstrata.llm.arrays import unflatten_bytes, flatten_bytes

SPACE = "▁"

# Score and last piece of the best path to a position. The piece is empty at the start of a unit.
Backpointer = tuple[float, str]
_START = (0.0, "")
_UNREACHED = (-math.inf, "")

_CACHE_SIZE = 2**18
_MAX_CACHED_UNIT_LENGTH = 48


class BoundaryState(NamedTuple):
    """A path's state at a chunk boundary: the crossing ``piece`` and its ``end`` offset."""

    end: int
    piece: str


class Chunk(NamedTuple):
    """A chunk covering the pieces that start in ``text[start:stop]``; the rest is context."""

    text: str
    start: int
    stop: int


def read_model(model: bytes) -> "sentencepiece_model_pb2.ModelProto":
    """Parse a serialized model, raising ``ValueError`` if its encoding is unsupported."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = proto.trainer_spec
    if spec.model_type not in (spec.UNIGRAM, spec.BPE) or not spec.byte_fallback:
        raise ValueError("the model must be a unigram or BPE model with byte fallback")
    if spec.treat_whitespace_as_suffix or any(
        piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in proto.pieces
    ):
        raise ValueError(
            "the model has trailing spaces, or user-defined or unused pieces"
        )
    return proto


class PieceLattice:
    """Encodes whole or chunked texts with the serialized SentencePiece ``model``."""

    def __init__(self, model: bytes):
        proto = read_model(model)
        vocab = {
            p.piece: (i, p.score)
            for i, p in enumerate(proto.pieces)
            if p.type == p.NORMAL
        }
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._is_bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self._scores = {piece: score for piece, (_, score) in vocab.items()}
        self._ids = {
            piece: struct.pack("i", piece_id) for piece, (piece_id, _) in vocab.items()
        }
        self._byte_ids = [
            struct.pack("i", self._normalizer.piece_to_id(f"<0x{byte:02X}>"))
            for byte in range(256)
        ]
        self.context = max(map(len, vocab))

        bigrams = {pair for piece in vocab for pair in pairwise(map(ord, piece))}
        alphabet = sorted({code_point for pair in bigrams for code_point in pair})
        self._letter_numbers = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letter_numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._together = np.zeros((len(alphabet) + 1,) * 2, bool)
        for pair in bigrams:
            self._together[tuple(self._letter_numbers[list(pair)])] = True

        self._known_units: dict[str, tuple[float, str, bytes]] = {}
        self._known_pairs: dict[str, bool] = {}

    def normalized(self, text: str) -> str:
        return self._normalizer.normalize(text)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the best-path token ids for each of the already normalized ``texts``."""
        text_bounds = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        is_split = self._meeting_places(joined)
        is_split[text_bounds] = True
        split_points = np.flatnonzero(is_split)
        data = np.frombuffer(joined.encode(), np.uint8)
        char_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
        units = pc.dictionary_encode(unflatten_bytes(data, char_offsets[split_points]))
        unique_units = units.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        encoded_units = pa.array(
            [self._unit_ids(unit) for unit in unique_units], pa.large_binary()
        )
        ids, offsets = flatten_bytes(encoded_units.take(units.indices))
        text_offsets = offsets[np.searchsorted(split_points, text_bounds)] // 4
        return pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), ids.view(np.int32)
        )

    def chunks(self, text: str, size: int) -> list[Chunk]:
        """Split normalized ``text`` every ``size`` characters, ignoring piece boundaries."""
        chunks = []
        for start in range(0, max(len(text), 1), size):
            offset = max(0, start - self.context)
            stop = min(start + size, len(text))
            chunks.append(
                Chunk(text[offset : stop + self.context], start - offset, stop - offset)
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the best score from each entry state to each exit state, up to a constant.

        The omitted constant is the score between the chunk's first and last split points.
        """
        entries = self._states(chunk.text, chunk.start)
        exits = self._states(chunk.text, chunk.stop)
        if not (split_points := self._meetings(chunk)):
            return np.array(
                [self._exit_scores(chunk, entry, exits) for entry in entries]
            )
        first, last = split_points
        entry_scores = [
            self._forward(chunk.text, entry, first)(first)[0] for entry in entries
        ]
        return np.add.outer(
            entry_scores, self._exit_scores(chunk, BoundaryState(last, ""), exits)
        )

    def backtrace(self, chunk: Chunk, entry_index: int, exit_index: int) -> np.ndarray:
        """Return the chunk's token ids on the best path from an entry state to an exit state."""
        text = chunk.text
        entry = self._states(text, chunk.start)[entry_index]
        exit_state = self._states(text, chunk.stop)[exit_index]
        ids = b""
        if split_points := self._meetings(chunk):
            first, last = split_points
            middle_ids = self.encode([text[first:last]]).values.to_numpy()
            ids = self._path_ids(text, entry, first) + middle_ids.tobytes()
            entry = BoundaryState(last, "")
        if exit_state != entry:
            ids += self._path_ids(text, entry, exit_state.end - len(exit_state.piece))
            ids += self._piece_ids(exit_state.piece)
        return np.frombuffer(ids, np.int32)

    def _meeting_places(self, text: str) -> np.ndarray:
        """Return a mask over positions 0 to ``len(text)`` marking the interior split points."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_ids = self._letter_numbers.take(code_points, mode="clip")
        is_split = np.zeros(len(text) + 1, bool)
        is_split[1:-1] = ~self._together.take(
            char_ids[:-1] * len(self._together) + char_ids[1:]
        )
        return is_split

    def _meetings(self, chunk: Chunk) -> list[int]:
        """Return the chunk's first and last split points, or an empty list if it has none."""
        split_points = np.flatnonzero(
            self._meeting_places(chunk.text)[chunk.start : chunk.stop]
        )
        return (
            (split_points[[0, -1]] + chunk.start).tolist() if split_points.size else []
        )

    def _states(self, text: str, boundary: int) -> list[BoundaryState]:
        """Return a state per piece covering the character before ``boundary``, in a fixed order."""
        states = [
            BoundaryState(end, text[start:end])
            for start in range(max(0, boundary - self.context), boundary)
            for end in range(boundary, min(start + self.context, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._scores
        ]
        return states or [BoundaryState(0, "")]

    def _exit_scores(
        self, chunk: Chunk, entry: BoundaryState, exits: Sequence[BoundaryState]
    ) -> list[float]:
        backpointer_at = self._forward(chunk.text, entry, chunk.stop)
        return [
            (
                0.0
                if (end, piece) == entry
                else self._extended(backpointer_at(end - len(piece)), piece)
            )
            for end, piece in exits
        ]

    def _forward(
        self, text: str, entry: BoundaryState, stop: int
    ) -> Callable[[int], Backpointer]:
        """Run the forward pass from ``entry`` to ``stop`` and return a backpointer lookup."""
        backpointers = {entry.end: (0.0, entry.piece)}
        furthest = entry.end

        def backpointer_at(position: int) -> Backpointer:
            return backpointers.get(position, _UNREACHED)

        for end in range(entry.end + 1, stop + 1):
            if (
                best := self._best_arrival(text, end, backpointer_at)
            ) is not _UNREACHED:
                backpointers[end], furthest = best, end
            elif end - furthest >= self.context:
                break
        return backpointer_at

    def _best_arrival(
        self, text: str, end: int, backpointer_at: Callable[[int], Backpointer]
    ) -> Backpointer:
        """Run one Viterbi step over the pieces ending at ``end``. Ties go to the longest piece."""
        best, scores = _UNREACHED, self._scores
        for start in range(max(0, end - self.context), end):
            piece = text[start:end]
            if piece in scores or start == end - 1:
                score = self._extended(backpointer_at(start), piece)
                if score > best[0]:
                    best = (score, piece)
                    if self._is_bpe:
                        break
        return best

    def _extended(self, backpointer: Backpointer, piece: str) -> float:
        """Return the path score after appending ``piece``.

        Unknown characters need no penalty because they are the same on every path.
        """
        score, previous = backpointer
        if not self._is_bpe or score == -math.inf:
            return score + self._scores.get(piece, 0.0)
        return score - 1 if self._may_follow(previous, piece) else -math.inf

    def _may_follow(self, previous: str, piece: str) -> bool:
        cache_key = f"{previous} {piece}"
        allowed = self._known_pairs.get(cache_key)
        if allowed is None:
            allowed = self._merged(previous + piece) == (
                [previous, piece] if previous else [piece]
            )
            _cache_put(self._known_pairs, cache_key, allowed)
        return allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE to ``text``, repeatedly merging the leftmost highest-scoring adjacent pair."""
        pieces, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(text)
        ]
        while (best := max(pair_scores, default=-math.inf)) > -math.inf:
            i = pair_scores.index(best)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], -math.inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], -math.inf)
        return pieces

    def _path_ids(self, text: str, entry: BoundaryState, position: int) -> bytes:
        """Backtrack from ``position`` to ``entry`` and return the best path's packed token ids."""
        backpointer_at = self._forward(text, entry, position)
        reversed_ids = []
        while position > entry.end:
            piece = backpointer_at(position)[1]
            if not piece:
                raise ValueError("no path connects these states")
            reversed_ids.append(self._piece_ids(piece))
            position -= len(piece)
        return b"".join(reversed(reversed_ids))

    def _unit_ids(self, unit: str) -> bytes:
        if len(unit) > _MAX_CACHED_UNIT_LENGTH:
            return self._path_ids(unit, BoundaryState(0, ""), len(unit))
        return self._solved(unit)[2]

    def _solved(self, unit: str) -> tuple[float, str, bytes]:
        """Return the best score, last piece and token ids of ``unit``, memoized by prefix."""
        result = self._known_units.get(unit) if unit else (*_START, b"")
        if result is None:
            score, piece = self._best_arrival(
                unit, len(unit), lambda n: self._solved(unit[:n])[:2]
            )
            result = (
                score,
                piece,
                self._solved(unit[: -len(piece)])[2] + self._piece_ids(piece),
            )
            _cache_put(self._known_units, unit, result)
        return result

    def _piece_ids(self, piece: str) -> bytes:
        return self._ids.get(piece) or b"".join(
            self._byte_ids[byte] for byte in piece.encode()
        )


def _cache_put(cache: dict, key: str, value: object) -> None:
    if len(cache) >= _CACHE_SIZE:
        cache.clear()
    cache[key] = value


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring. The product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state index before the first chunk and after each chunk.

    The up-sweep multiplies adjacent matrices until one remains. The down-sweep then recovers
    the state between the two halves of each product from its entry and exit states.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, level[i : i + 2]) for i in range(0, len(level), 2)]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        refined = [0]
        for i, (entry, exit_state) in enumerate(pairwise(states)):
            if 2 * i + 1 < len(level):
                refined.append(
                    int(
                        (level[2 * i][entry] + level[2 * i + 1][:, exit_state]).argmax()
                    )
                )
            refined.append(exit_state)
        states = refined
    return states
