"""A SentencePiece model as a cascade of weighted finite-state transducers over UTF-8 bytes.

    text ∘ Normaliser ∘ Lexicon (pieces and byte fallback) ∘ MergeFilter

The cascade is compiled once into arrays. Composing it with an input gives an acyclic lattice, and the encoding is
the lattice's shortest path in the tropical (min, +) semiring. Every step is vectorised over a batch of inputs.
Internally, SentencePiece's space marker is represented as a plain space.
"""

from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from merchlake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from merchlake.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"

# Out-of-vocabulary characters cost this much more than the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

NO_OUTPUT = -1

# Very few lattice segments are longer than this, so vectorising beyond it has no benefit.
LOCKSTEP_BYTES = 256


class Lattice(NamedTuple):
    """Arcs that consume input bytes ``first`` to ``last`` (inclusive) and emit ``piece``."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray


class Normaliser:
    """A deterministic transducer that applies the model's character map and then its whitespace rules to each text."""

    def __init__(self, model: PieceModel) -> None:
        # The map is already serialised as an automaton: a double-array trie followed by its null-terminated outputs.
        trie_bytes = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(
            model.character_map[4 : 4 + trie_bytes], "<u4"
        ).astype(np.int64)
        self._outputs = np.frombuffer(model.character_map[4 + trie_bytes :], np.uint8)
        remove_extra_spaces = model.remove_extra_whitespaces
        rules = [
            (remove_extra_spaces, "^ +", ""),
            (remove_extra_spaces, "  +", " "),
            (model.add_dummy_prefix, "(?s)^(.)", r" \1"),
            (True, SPACE_MARK, " "),
            (remove_extra_spaces, " +$", ""),
        ]
        self._rewrites = [
            (pattern, replacement) for enabled, pattern, replacement in rules if enabled
        ]

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise an array of non-null Arrow strings."""
        if len(self._units):
            texts = self._map_characters(*get_binary_buffers(texts))
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts

    def _map_characters(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply the character map using leftmost-longest matching."""
        trie_offsets = (self._units >> 10) << ((self._units & 0x200) >> 6)
        labels = self._units & 0x800000FF
        has_leaf = self._units & 0x100 > 0
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        match_lengths, output_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(_is_utf8_start_byte(data))
        state = np.full(len(starts), trie_offsets[0])
        length = 0
        while len(starts):
            state ^= data[starts + length]
            valid = labels[state] == data[starts + length]
            starts = starts[valid]
            final = has_leaf[state[valid]]
            state = state[valid] ^ trie_offsets[state[valid]]
            length += 1
            match_lengths[starts[final]], output_offsets[starts[final]] = (
                length,
                self._units[state[final]] & 0x7FFFFFFF,
            )
            active = starts + length < text_ends[starts]
            starts, state = starts[active], state[active]

        selected, previous_end = [], 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= previous_end:
                selected.append(start)
                previous_end = start + match_lengths[start]
        selected = np.array(selected, np.int64)
        terminators = np.flatnonzero(self._outputs == 0)
        source_offsets = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[concat_ranges(selected, match_lengths[selected])] = 0
        source_offsets[selected] = len(data) + output_offsets[selected]
        sizes[selected] = (
            terminators[np.searchsorted(terminators, output_offsets[selected])]
            - output_offsets[selected]
        )
        mapped = np.concatenate([data, self._outputs])[
            concat_ranges(source_offsets, sizes)
        ]
        return to_binary_array(mapped, lengths_to_offsets(sizes)[offsets]).cast(
            pa.large_string()
        )


class MergeFilter:
    """An acceptor over pieces for BPE models, where scores are merge priorities rather than piece weights.

    The state is the previous piece. A transition costs 0 if running BPE on the two concatenated pieces yields the same
    pair, and is disallowed otherwise. Exactly one segmentation is accepted: the one BPE produces (Berglund, Martens
    and van der Merwe, CIAA 2024). There are too many arcs to precompute, so they are expanded lazily.
    """

    # Number of slots in the piece-pair cache; a prime.
    SLOTS = 1_048_573

    def __init__(self, ids: dict[str, int], scores: Sequence[float]) -> None:
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character in a BPE piece must be a piece too")
        self._size = len(scores)
        merges = {
            ids[text[:split_pos]] * self._size + ids[text[split_pos:]]: scores[piece]
            for text, piece in ids.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in ids and text[split_pos:] in ids
        }
        self._merges = pd.Index(merges, np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)

        # Record each piece's merge history: its first and last parts before every merge, and that merge's score.
        shape = self._size, max(map(len, ids))
        self._heads, self._tails = np.zeros((2, *shape), np.int32)
        self._steps = np.full(shape, -np.inf, np.float32)
        self.reachable = {}
        for text, piece in ids.items():
            parts = list(text)
            for step in range(len(text)):
                self._heads[piece, step], self._tails[piece, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                candidates = [
                    (-scores[ids[a + b]], pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                    if a + b in ids
                ]
                if not candidates:
                    break
                cost, pos = min(candidates)
                self._steps[piece, step] = -cost
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.reachable[text] = piece
        self._seen = self._allowed = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow the corresponding ``left`` piece."""
        if self._seen is None:
            self._seen, self._allowed = np.full(self.SLOTS, -1), np.zeros(
                self.SLOTS, bool
            )
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys % self.SLOTS
        allowed = self._allowed[slots]
        cache_misses = np.flatnonzero(self._seen[slots] != pair_keys)
        if len(cache_misses):
            codes, new_keys = pd.factorize(pair_keys[cache_misses])
            results = self._stay_apart(*np.divmod(new_keys, self._size))
            allowed[cache_misses] = results[codes]
            self._seen[new_keys % self.SLOTS], self._allowed[new_keys % self.SLOTS] = (
                new_keys,
                results,
            )
        return allowed

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs where no merge crosses the boundary between the two pieces.

        Replays the merge history of both pieces, highest score first, breaking ties by leftmost position.
        """
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._steps.shape[1]
        right = right * self._steps.shape[1]
        while len(pending):
            boundary_key = self._tails.take(left).astype(
                np.int64
            ) * self._size + self._heads.take(right)
            boundary_score = self._merge_scores[self._merges.get_indexer(boundary_key)]
            left_score = self._steps.take(left)
            right_score = self._steps.take(right)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return allowed


class Lexicon:
    """The Kleene closure of a trie that consumes a piece's bytes and emits its id, weighted by its negated score.

    Out-of-vocabulary characters take a fallback arc, which emits one id per byte, or the unknown id if the model
    has no byte pieces.
    """

    def __init__(self, model: PieceModel) -> None:
        scores = [piece.score for piece in model.pieces]
        ids_by_kind = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids_by_kind[piece.kind][piece.text.replace(SPACE_MARK, " ")] = piece_id
        self._filter = (
            MergeFilter(ids_by_kind[PieceType.NORMAL], scores) if model.is_bpe else None
        )
        ids = self._filter.reachable if self._filter else ids_by_kind[PieceType.NORMAL]
        self.words_are_independent = (
            not any(" " in text.lstrip(" ") for text in ids) and " " in ids
        )

        (self._unknown,) = ids_by_kind[PieceType.UNKNOWN].values()
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(ids_by_kind[PieceType.BYTE].items())],
            np.int32,
        )
        self._weights = -np.array(scores)
        self._weights[self._unknown] = (
            self._weights[list(ids.values())].max() + UNKNOWN_PENALTY
        )

        # Arcs are keyed by 256 * state + byte. A key's position in the index is its target state.
        arcs, outputs = {-1: 0}, {}
        for text, piece in ids.items():
            state = 0
            for byte in text.encode():
                state = arcs.setdefault(256 * state + byte, len(arcs))
            outputs[state] = piece
        self._arcs = pd.Index(arcs, np.int64)
        self._outputs = np.array(
            [outputs.get(state, NO_OUTPUT) for state in range(len(arcs))], np.int32
        )

    def encode(self, inputs: pa.Array) -> pa.Array:
        """Return the token ids on each normalised input's shortest path as binary-packed 32-bit integers."""
        data, offsets = get_binary_buffers(inputs)
        path = self.shortest_path(self.compose(data, offsets), len(data))
        token_ids = np.full(len(data), NO_OUTPUT, np.int32)
        token_ids[path.last] = path.piece
        first, last = (
            positions[path.piece == self._unknown]
            for positions in (path.first, path.last)
        )
        if len(self._byte_ids):
            fallback_positions = concat_ranges(first, last - first + 1)
            token_ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        else:
            # Collapse consecutive unknown characters into a single unknown token.
            token_ids[
                last[(token_ids[first - 1] == self._unknown) & ~np.isin(first, offsets)]
            ] = NO_OUTPUT
        return to_binary_array(
            token_ids[token_ids != NO_OUTPUT],
            lengths_to_offsets(token_ids != NO_OUTPUT)[offsets],
        )

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from every character, without crossing input boundaries."""
        is_input_boundary = np.zeros(len(data) + 1, bool)
        is_input_boundary[offsets] = True
        char_starts = np.flatnonzero(_is_utf8_start_byte(data))
        first = char_starts
        last = char_starts
        state = np.zeros(len(char_starts), np.int64)
        matches = []
        while len(first):
            state = self._arcs.get_indexer(256 * state + data[last])
            final = np.flatnonzero((state >= 0) & (self._outputs[state] != NO_OUTPUT))
            matches.append((first[final], last[final], self._outputs[state[final]]))
            active = np.flatnonzero((state >= 0) & ~is_input_boundary[last + 1])
            first = first[active]
            last = last[active] + 1
            state = state[active]

        shortest_match_ends = np.full(len(data), -1)
        for first, last, _ in reversed(matches):
            shortest_match_ends[first] = last
        char_ends = np.append(char_starts[1:], len(data)) - 1
        is_unknown = shortest_match_ends[char_starts] != char_ends
        matches.append(
            (
                char_starts[is_unknown],
                char_ends[is_unknown],
                np.full(is_unknown.sum(), self._unknown, np.int32),
            )
        )
        return Lattice(*map(np.concatenate, zip(*matches)))

    def shortest_path(self, lattice: Lattice, n_bytes: int) -> Lattice:
        """Return the arcs of the minimum-weight path through all ``n_bytes`` bytes. Ties favour the longer last piece.

        States that no arc spans lie on every path and split the lattice into independent segments. These are solved in
        parallel: each pass relaxes the outgoing arcs of the next state in every segment.
        """
        overlaps = np.cumsum(
            np.bincount(lattice.first, minlength=n_bytes)
            - np.bincount(lattice.last, minlength=n_bytes)
        )
        segment_ends = np.flatnonzero(overlaps == 0)
        lengths = np.diff(segment_ends, prepend=-1)
        depths = concat_ranges(np.zeros_like(lengths), lengths).astype(
            np.min_scalar_type(lengths.max())
        )[lattice.first]
        arcs_by_depth = np.argsort(depths, kind="stable")

        # Entry i of both arrays refers to the state after byte i.
        distance = np.full(n_bytes, np.inf)
        best_arc = np.zeros(n_bytes, np.int64)
        bounds = lengths_to_offsets(np.bincount(depths)[:LOCKSTEP_BYTES]).tolist()
        for depth, (start, stop) in enumerate(pairwise(bounds)):
            arcs = arcs_by_depth[start:stop]
            source = lattice.first[arcs] - 1
            last = lattice.last[arcs]
            piece = lattice.piece[arcs]
            new_distance = self._weights[piece] + (distance[source] if depth else 0)
            is_shorter = new_distance < distance[last]
            if self._filter and depth:
                is_shorter &= self._filter.allows(
                    lattice.piece[best_arc[source]], piece
                )
            distance[last[is_shorter]], best_arc[last[is_shorter]] = (
                new_distance[is_shorter],
                arcs[is_shorter],
            )
        self._relax_in_turn(lattice, arcs_by_depth[bounds[-1] :], distance, best_arc)

        on_path = np.zeros(len(depths), bool)
        arcs = best_arc[segment_ends]
        while len(arcs):
            on_path[arcs] = True
            arcs = best_arc[lattice.first[arcs[depths[arcs] > 0]] - 1]
        return Lattice(*(array[on_path] for array in lattice))

    def _relax_in_turn(
        self,
        lattice: Lattice,
        arcs: np.ndarray,
        distance: np.ndarray,
        best_arc: np.ndarray,
    ) -> None:
        """Relax arcs sequentially for the remainder of long segments, such as a run of one repeated letter."""
        first, last, pieces = map(memoryview, lattice)
        weights, distance, best_arc = map(
            memoryview, (self._weights, distance, best_arc)
        )
        is_allowed = cache(
            lambda left, right: not self._filter
            or self._filter.allows(*np.array([[left], [right]]))[0]
        )
        for arc in memoryview(arcs):
            source, piece = first[arc] - 1, pieces[arc]
            new_distance = distance[source] + weights[piece]
            if new_distance < distance[last[arc]] and is_allowed(
                pieces[best_arc[source]], piece
            ):
                distance[last[arc]], best_arc[last[arc]] = new_distance, arc


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
