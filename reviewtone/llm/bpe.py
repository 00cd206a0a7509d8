"""Byte-level BPE encoding and decoding using the merge ranks of a ``.tiktoken`` file.

The bytes of a batch's distinct pre-tokens form one linked list. Mergeable adjacent pairs are
stored in a bucket queue keyed by rank, a hierarchical bitmap finds the lowest non-empty bucket,
and all positions of that rank are merged at once. Entries invalidated by earlier merges are
skipped when popped. Pre-tokens are never rescanned, so a million-byte pre-token costs no more than
a million bytes of short words.
"""

import base64
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtone.llm.batches import map_texts, broadcast_model

# Pre-tokenization pattern for the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size is capped because the vocabulary is broadcast to every Python worker.
MAX_VOCABULARY_BYTES = 16 * 2**20

_NO_RANK = np.iinfo(np.int32).max

# Character classes that grow across Unicode versions, each mapped to a stable member, and a code
# point that is permanently unassigned.
_GROWING_CLASSES = {r"\p{L}": "\u4e00", r"\p{N}": "0"}
_UNASSIGNED = "\uffff"


class RankQueue:
    """Bucket queue of positions that finds the lowest rank in a few find-first-set steps.

    The bottom-level bitmap has a bit set for each non-empty bucket. Each higher level has a bit
    set for each non-zero 64-bit word in the level below.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps = [[0] * (n_ranks // 64 + 1)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * ((len(self._bitmaps[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping pairs with no rank."""
        mergeable_idx = np.flatnonzero(ranks != _NO_RANK)
        if not len(mergeable_idx):
            return
        mergeable_idx = mergeable_idx[ranks[mergeable_idx].argsort()]
        ranks = ranks[mergeable_idx]
        positions = positions[mergeable_idx]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked non-empty bucket and return its rank and positions."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        slot = rank
        for bitmap in self._bitmaps:
            slot, bit = divmod(slot, 64)
            bitmap[slot] &= ~(1 << bit)
            if bitmap[slot]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        slot = rank
        for bitmap in self._bitmaps:
            slot, bit = divmod(slot, 64)
            bitmap[slot] |= 1 << bit


class Vocabulary:
    """BPE tokens in rank order, plus the pre-tokenization pattern. A token's rank is its id."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._ids = {token: rank for rank, token in enumerate(tokens)}
        if sum(map(len, tokens)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary must not exceed {MAX_VOCABULARY_BYTES:,} bytes"
            )
        if len(self._ids) < len(tokens) or any(
            bytes([b]) not in self._ids for b in range(256)
        ):
            raise ValueError("a vocabulary needs every single byte, and no token twice")
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([self._ids[bytes([b])] for b in range(256)], np.int32)
        merges = sorted(
            (self._ids[token[:split]] << 32 | self._ids[token[split:]], rank)
            for token, rank in self._ids.items()
            for split in range(1, len(token))
            if token[:split] in self._ids and token[split:] in self._ids
        )
        pairs, ranks = zip(*merges, (np.iinfo(np.int64).max, _NO_RANK))
        self._pairs = np.array(pairs)
        self._pair_ranks = np.array(ranks, np.int32)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a local file with one base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(lines))):
            raise ValueError(
                f"the ranks in {path} must run from 0 without gaps or repeats"
            )
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode_batch(self, texts: Sequence[bytes]) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        pieces, piece_indices = self._cut(texts, {})
        if substitutions := _get_char_substitutions(pieces):
            pieces, piece_indices = self._cut(texts, substitutions)
        encoded = self._encode_pieces([piece.encode() for piece in pieces])
        ordered_ids = encoded.take(np.concatenate(piece_indices))
        offsets = ordered_ids.offsets.take(
            np.cumsum([len(indices) for indices in piece_indices])
        )
        return pa.ListArray.from_arrays(offsets, ordered_ids.values)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes; null if the list is null or contains an unknown id."""
        flat = ids.values.fill_null(-1).to_numpy()
        pieces = self._tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def _cut(
        self, texts: Sequence[bytes], substitutions: dict[str, str]
    ) -> tuple[list[str], list[np.ndarray]]:
        """Pre-tokenize texts, returning the distinct pre-tokens and each text's indices into them.

        The list of index arrays starts with an extra empty array. ``substitutions`` only affect
        where a text is split; the pre-tokens keep their original characters.
        """
        substituted_chars = set(substitutions)
        translation_table = str.maketrans(substitutions)
        piece_to_index = defaultdict(count().__next__)
        piece_indices = [np.empty(0, np.int32)]
        for data in texts:
            text = data.decode(errors="replace")
            if substituted_chars and not substituted_chars.isdisjoint(text):
                matches = self._pattern.finditer(
                    text.translate(translation_table), concurrent=False
                )
                pieces = [text[match.start() : match.end()] for match in matches]
            else:
                pieces = self._pattern.findall(text, concurrent=False)
            piece_indices.append(
                np.fromiter(
                    map(piece_to_index.__getitem__, pieces), np.int32, len(pieces)
                )
            )
        return list(piece_to_index), piece_indices

    def _encode_pieces(self, pieces: Sequence[bytes]) -> pa.Array:
        """Encode each pre-token as a list of ids, skipping merges for those in the vocabulary."""
        piece_ids = np.array([self._ids.get(piece, -1) for piece in pieces], np.int32)
        merge_inputs = [
            piece if piece_id < 0 else b"?"
            for piece, piece_id in zip(pieces, piece_ids.tolist())
        ]
        tokens = self._byte_ids[
            np.frombuffer(b"|".join([b"", *merge_inputs, b""]), np.uint8)
        ]
        # Separators get a sentinel id to prevent merges across pre-token boundaries.
        separators = np.cumsum([0, *(len(piece) + 1 for piece in merge_inputs)])
        tokens[separators] = -1
        tokens[separators[:-1][piece_ids >= 0] + 1] = piece_ids[piece_ids >= 0]
        self._merge(tokens)
        is_token = tokens >= 0
        return pa.ListArray.from_arrays(
            np.cumsum(is_token, dtype=np.int32)[separators], tokens[is_token]
        )

    def _merge(self, tokens: np.ndarray) -> None:
        """Merge adjacent pairs in place, lowest rank and leftmost first; freed slots become -1."""
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._rank_of(tokens, np.roll(tokens, -1))
        queue = RankQueue(len(self._tokens))
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            merge_pos = _drop_overlapping_pairs(candidates, next_pos)
            left = prev_pos[merge_pos]
            removed = next_pos[merge_pos]
            right = next_pos[removed]
            left_token = tokens[left]
            adjacent = np.flatnonzero(right[:-1] == merge_pos[1:])
            left[adjacent + 1], left_token[adjacent + 1] = merge_pos[adjacent], rank
            left_rank = self._rank_of(left_token, np.int32(rank))
            right_rank = self._rank_of(np.int32(rank), tokens[right])

            # If a merge creates a lower-ranked pair, requeue all later merges so it goes first.
            preempting = np.flatnonzero(np.minimum(left_rank, right_rank) < rank)
            if len(preempting):
                merges = np.stack(
                    [merge_pos, left, removed, right, left_rank, right_rank]
                )
                merge_pos, left, removed, right, left_rank, right_rank = merges[
                    :, : preempting[0] + 1
                ]
                deferred = candidates[candidates > merge_pos[-1]]
                queue.push(pair_ranks[deferred], deferred)

            tokens[merge_pos], tokens[removed] = rank, -1
            next_pos[merge_pos], prev_pos[right] = right, merge_pos
            pair_ranks[removed], pair_ranks[merge_pos], pair_ranks[left] = (
                _NO_RANK,
                right_rank,
                left_rank,
            )
            queue.push(
                np.concatenate([left_rank, right_rank]),
                np.concatenate([left, merge_pos]),
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, without truncation or special tokens.

    Null and empty texts produce no ids. Invalid UTF-8 is read as the replacement character. Letter
    and number classes follow the installed ``tiktoken``. Encoding is deterministic, and an empty
    DataFrame stays empty.
    """
    get_vocabulary = broadcast_model(vocabulary)
    return map_texts(
        text, lambda texts: get_vocabulary().encode_batch(texts), "array<int>"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; null if the array is null or any id is null or unknown."""
    get_vocabulary = broadcast_model(vocabulary)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return get_vocabulary().decode_batch(batch)

    return F.arrow_udf(decode_batch, "binary")(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and then decode in one UDF, returning the struct ``(packed_ids, decoded)``.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, the format that training code
    memory-maps. Both fields are empty for null and empty texts.
    """
    get_vocabulary = broadcast_model(vocabulary)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = get_vocabulary().encode_batch(texts)
        data = ids.values.to_numpy().astype("<u4")
        offsets = 4 * ids.offsets.to_numpy()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        decoded = get_vocabulary().decode_batch(ids)
        return pa.StructArray.from_arrays(
            [packed_ids, decoded], ["packed_ids", "decoded"]
        )

    return map_texts(text, encode_and_decode, "packed_ids binary, decoded binary")


def _get_char_substitutions(pieces: Iterable[str]) -> dict[str, str]:
    """Return substitutes for characters that ``regex`` and ``tiktoken`` classify differently.

    The libraries bundle different Unicode versions, and each substitute belongs to the class that
    ``tiktoken`` assigns. ``tiktoken`` is used only to query its Unicode tables: an encoding
    without merges returns the bytes of the characters that its pattern matches.
    """
    characters = "".join(set("".join(pieces)))
    if characters.isascii():
        return {}
    no_merges = {
        "mergeable_ranks": {bytes([b]): b for b in range(256)},
        "special_tokens": {},
    }
    regex_only, tiktoken_only = {}, {}
    for pattern, member in _GROWING_CLASSES.items():
        encode_matches = tiktoken.Encoding(
            "class", pat_str=pattern, **no_merges
        ).encode_ordinary
        tiktoken_chars = set(bytes(encode_matches(characters)).decode())
        regex_chars = regex.findall(pattern, characters)
        regex_only |= dict.fromkeys(set(regex_chars) - tiktoken_chars, _UNASSIGNED)
        tiktoken_only |= dict.fromkeys(tiktoken_chars.difference(regex_chars), member)
    return regex_only | tiktoken_only


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, as in ``aaaa``, starting with the first."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.r_[False, overlaps], 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
