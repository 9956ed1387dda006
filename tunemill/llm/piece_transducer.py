"""Compile a SentencePiece model into a weighted finite-state transducer from text to piece ids.

The input is composed with three automata. The normaliser rewrites spaces. The lexicon has a path
for every piece and a byte-fallback arc for every out-of-vocabulary character. The third automaton
depends on the model type:

- Unigram models do not need one: each arc's weight is its piece's negative log-probability.
- BPE scores are merge ranks, so summing them would not reproduce BPE tokenization. However, a
  sequence is a valid BPE tokenization if and only if every adjacent pair is (Berglund and van der
  Merwe, "Formalizing BPE Tokenization", 2023). The automaton's state is therefore the previous
  piece, and an arc has weight 0 if the next piece may follow it and infinity otherwise.

The encoding is the shortest path in the tropical (min, +) semiring.
"""

from __future__ import annotations

import math
import re
from array import array
from dataclasses import dataclass
from functools import cache, lru_cache
from heapq import merge
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece's whitespace marker and its penalty for unknown characters.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_PieceType = ModelProto.SentencePiece
_SPACES_PATTERN = re.compile(" +")
_PAIR_CACHE_SIZE = 1 << 19
_NO_PIECE = -1


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding. `pieces` maps text (with literal spaces) to (id, cost)."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    adds_space: bool
    squeezes_spaces: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a BPE or unigram model with byte fallback and identity normalisation.

    User-defined and unused pieces are not supported.
    """
    model = ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normaliser.precompiled_charsmap
        or not normaliser.escape_whitespaces
        or any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError("This kind of SentencePiece model is not supported")
    pieces, surfaces, byte_ids = {}, [], {}
    for piece_id, piece in enumerate(model.pieces):
        text = piece.piece.replace(SPACE_MARKER, " ")
        if piece.type == _PieceType.NORMAL:
            pieces[text] = piece_id, -piece.score
            surfaces.append(text.encode())
        elif piece.type == _PieceType.BYTE:
            surfaces.append(bytes([int(text.strip("<>"), 16)]))
            byte_ids[surfaces[-1]] = piece_id
        else:
            surfaces.append(
                trainer.unk_surface.encode() * (piece.type == _PieceType.UNKNOWN)
            )
    return PieceModel(
        pieces,
        surfaces,
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        unknown_id=trainer.unk_id,
        merges=trainer.model_type == TrainerSpec.BPE,
        adds_space=normaliser.add_dummy_prefix,
        squeezes_spaces=normaliser.remove_extra_whitespaces,
    )


class Transducer:
    def __init__(self, model: PieceModel):
        self.model = model
        self.alphabet = {text for text in model.pieces if len(text) == 1}
        self.lexicon = ahocorasick.Automaton()
        for text, (piece_id, cost) in model.pieces.items():
            self.lexicon.add_word(
                text, (len(text), piece_id, 0.0 if model.merges else cost)
            )
        self.lexicon.make_automaton()
        max_cost = max(cost for _, cost in model.pieces.values())
        self.fallback = (
            1,
            _NO_PIECE,
            0.0 if model.merges else max_cost + _UNKNOWN_PENALTY,
        )
        self.merge_order = _BpeMergeAutomaton(model) if model.merges else None
        # It is safe to split between two bytes that are never adjacent within a piece, unless they
        # belong to the same UTF-8 character.
        self.can_cut = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        byte_pairs = {pair for text in model.pieces for pair in pairwise(text.encode())}
        self.can_cut[tuple(zip(*byte_pairs))] = False

    def normalise(self, text: str) -> str:
        if self.model.squeezes_spaces:
            text = _SPACES_PATTERN.sub(" ", text).lstrip(" ").rstrip(" " + SPACE_MARKER)
        if text and self.model.adds_space:
            text = " " + text
        return text.replace(SPACE_MARKER, " ")

    def segments(self, texts: list[str]) -> pa.ListArray:
        """Normalise each text and split it at boundaries that no piece can span."""
        utf8_texts = [self.normalise(text).encode() for text in texts]
        text_bytes = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = np.ones(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self.can_cut[text_bytes[:-1], text_bytes[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(segment_offsets), pa.py_buffer(text_bytes)
        segments = pa.LargeStringArray.from_buffers(len(segment_offsets) - 1, *buffers)
        return pa.ListArray.from_arrays(
            segment_offsets.searchsorted(text_offsets), segments
        )

    def shortest_path(self, segment: str) -> bytes:
        """Return the piece ids on the shortest path, packed as 32-bit integers.

        Each state of the composition is a position in the segment. The lexicon yields arcs ordered
        by end position, so a single pass relaxes them in topological order.
        """
        arcs = self.lexicon.iter(segment)
        if not self.alphabet.issuperset(segment):
            unknown_positions = (
                i for i, char in enumerate(segment) if char not in self.alphabet
            )
            arcs = merge(
                arcs,
                ((i, self.fallback) for i in unknown_positions),
                key=lambda arc: arc[0],
            )
        may_follow = self.merge_order and self.merge_order.may_follow
        # Entry i is the state after character i. The last entry (index -1) is the start state.
        distance = [math.inf] * len(segment) + [0.0]
        backpointers = [self.fallback] * len(distance)
        for end, arc in arcs:
            length, piece_id, weight = arc
            path_cost = distance[end - length] + weight
            if path_cost < distance[end] and (
                not may_follow or may_follow(backpointers[end - length][1], piece_id)
            ):
                distance[end], backpointers[end] = path_cost, arc

        ids, end = array("i"), len(segment) - 1
        while end >= 0:
            length, piece_id, _ = backpointers[end]
            if piece_id != _NO_PIECE:
                ids.append(piece_id)
            else:
                ids.extend(
                    self.model.byte_ids[byte]
                    for byte in reversed(segment[end].encode())
                )
            end -= length
        ids.reverse()
        return ids.tobytes()


class _BpeMergeAutomaton:
    """Automaton that accepts only valid BPE tokenizations. Arcs are computed lazily."""

    def __init__(self, model: PieceModel):
        self.rank = {text: cost for text, (_, cost) in model.pieces.items()}
        self.text = {piece_id: text for text, (piece_id, _) in model.pieces.items()}
        self.history = cache(self._history)
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether both pieces are fully merged before any merge crosses their boundary."""
        if right_id == _NO_PIECE:
            return True
        right_steps = self.history(right_id)
        if left_id == _NO_PIECE or not right_steps:
            return bool(right_steps)
        left_steps = self.history(left_id)
        left_index = 0
        right_index = 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_rank = self.rank.get(tail + head, math.inf)
            # Rank ties are broken in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_index += 1
            elif left_rank < math.inf:
                left_index += 1
            else:
                return True

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge rank) for each step in merging a piece.

        The list is empty if BPE merging cannot produce the piece.
        """
        symbols, steps = list(self.text[piece_id]), []
        while True:
            ranks = [self.rank.get(a + b, math.inf) for a, b in pairwise(symbols)]
            best_rank = min(ranks, default=math.inf)
            steps.append((symbols[0], symbols[-1], best_rank))
            if best_rank == math.inf:
                return steps if len(symbols) == 1 else []
            i = ranks.index(best_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
