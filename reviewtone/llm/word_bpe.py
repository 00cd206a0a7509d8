"""BPE encoding and decoding with end-of-word suffixes, configured by a JSON tokenizer file.

Text is normalized and split into words, and each distinct word in a batch is encoded once. A word's
symbols are stored contiguously in a flat array, with a parallel array holding the merge rank of
each boundary. Each step finds the lowest rank in every word, merges that pair and recomputes the
two adjacent ranks. Words are short, so a linear scan is cheaper than a priority queue, and each
step is vectorized across all words.
"""

import json
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from reviewtone.llm.batches import map_texts, broadcast_model

# A word is a contraction, a run of letters, one digit, or a run of symbols. Whitespace is dropped.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# The pipeline configuration that a tokenizer file must declare.
_SUPPORTED = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {"pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
    "model": {
        "dropout": None,
        "continuing_subword_prefix": None,
        "ignore_merges": False,
    },
    "decoder": None,
}

# Limit the size because the tokenizer is broadcast to every Python worker.
MAX_TOKENIZER_BYTES = 32 * 2**20

_NO_RANK = np.iinfo(np.int32).max


class Merges:
    """BPE merge rules, given as ``(left, right, merged)`` token ids in rank order.

    A merge must not use a token produced by a later merge. BPE training yields this order.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        for rank, (left, right, _) in enumerate(merges):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        left, right, self._joined = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        sort_order = pairs.argsort()
        self._pairs = np.append(pairs[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, _NO_RANK).astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each word's merged token ids, given flattened ``symbols`` and word ``lengths``.

        ``ranks[i]`` is the rank of the boundary after symbol ``i``. All occurrences of a word's
        lowest-ranked pair are merged in one step, so even a very long word is scanned at most once
        per distinct merge. A word is removed from the working arrays when no merge applies.
        """
        n_words = len(lengths)
        symbols = symbols.astype(np.int32)
        word_ids = np.arange(n_words)
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        ranks[lengths.cumsum() - 1] = _NO_RANK
        word_id_chunks = [word_ids[:0]]
        token_chunks = [symbols[:0]]
        while len(word_ids):
            starts = lengths.cumsum() - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks != _NO_RANK
            merge_idx = _drop_overlapping_boundaries(
                np.flatnonzero(
                    ranks == np.where(is_active, min_ranks, -1).repeat(lengths)
                )
            )
            word_idx = starts.searchsorted(merge_idx, "right") - 1

            symbols[merge_idx] = symbols[merge_idx + 1] = self._joined[ranks[merge_idx]]
            idx_with_prev = merge_idx[merge_idx > starts[word_idx]]
            idx_with_next = merge_idx[
                merge_idx + 2 < starts[word_idx] + lengths[word_idx]
            ]
            ranks[merge_idx] = _NO_RANK
            ranks[idx_with_prev - 1] = self._rank_of(
                symbols[idx_with_prev - 1], symbols[idx_with_prev]
            )
            ranks[idx_with_next] = self._rank_of(
                symbols[idx_with_next], symbols[idx_with_next + 2]
            )

            keep_mask = is_active.repeat(lengths)
            word_id_chunks.append(word_ids[~is_active].repeat(lengths[~is_active]))
            token_chunks.append(symbols[~keep_mask])
            keep_mask[merge_idx + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = (lengths - np.bincount(word_idx, minlength=len(word_ids)))[
                is_active
            ]
            word_ids = word_ids[is_active]

        token_word_ids = np.concatenate(word_id_chunks)
        offsets = np.append(0, np.bincount(token_word_ids, minlength=n_words).cumsum())
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(token_chunks)[token_word_ids.argsort(stable=True)]
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


class WordTokenizer:
    """A lowercasing, byte-level BPE tokenizer with an end-of-word suffix such as ``</w>``."""

    def __init__(self, description: dict):
        added_tokens = description["added_tokens"]
        added_tokens_supported = not any(
            token["normalized"]
            or token["single_word"]
            or regex.search(r"\s", token["content"])
            for token in added_tokens
        )
        if not (added_tokens_supported and _json_contains(description, _SUPPORTED)):
            raise ValueError(
                "the file describes another kind of tokenizer than BPE with word ends"
            )
        model = description["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split() if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self._last_ids = np.array(
            [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
        )

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special = regex.compile(
            r"(\L<tokens>)", tokens=[*self._special_ids] or [" "]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        self._word = regex.compile(WORD_PATTERN)
        self._their_normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._their_splitter = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a local file in the format of the ``tokenizers`` library."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"a tokenizer file must not exceed {MAX_TOKENIZER_BYTES:,} bytes"
            )
        return cls(json.loads(Path(path).read_bytes()))

    def encode_batch(self, texts: Sequence[bytes]) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids.

        Words never contain whitespace, so each distinct whitespace-delimited chunk is split once.
        """
        chunks = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = chunks.values.view(pa.binary()).dictionary_encode()
        distinct_chunks = [
            chunk.decode(errors="replace")
            for chunk in dict_encoded.dictionary.to_pylist()
        ]
        new_unicode_chars = set(
            filter(_is_unassigned_in_unicode_3_2, set("".join(distinct_chunks)))
        )
        word_to_id = defaultdict(count().__next__)
        word_ids = []
        offsets = [0]
        for chunk in distinct_chunks:
            word_ids += map(
                word_to_id.__getitem__, self._words(chunk, new_unicode_chars)
            )
            offsets.append(len(word_ids))
        tokens_by_chunk = _gather_and_concat(
            self._encode_words(list(word_to_id)),
            pa.array(word_ids, pa.int32()),
            offsets,
        )
        return _gather_and_concat(tokens_by_chunk, dict_encoded.indices, chunks.offsets)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids into space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = np.flatnonzero(tokens.is_valid()).searchsorted(ids.offsets)
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _words(self, chunk: str, new_unicode_chars: set[str]) -> list[str | int]:
        """Split a chunk into normalized words and special token ids, in order.

        Unicode tables differ between libraries for ``new_unicode_chars``, so parts containing them
        fall back to the ``tokenizers`` library that the file was built for.
        """
        words = []
        for part in self._special.split(chunk, concurrent=False):
            if part in self._special_ids:
                words.append(self._special_ids[part])
            elif new_unicode_chars and not new_unicode_chars.isdisjoint(part):
                normalized = self._their_normalizer.normalize_str(part)
                words += [
                    word
                    for word, _ in self._their_splitter.pre_tokenize_str(normalized)
                ]
            else:
                # Match per-character lowercasing, which never converts sigma to its final form.
                normalized = (
                    unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                )
                words += self._word.findall(normalized, concurrent=False)
        return words

    def _encode_words(self, words: Sequence[str | int]) -> pa.Array:
        special_ids = np.array(
            [word if isinstance(word, int) else -1 for word in words], np.int32
        )
        word_bytes = [
            b"?" if isinstance(word, int) else word.encode() for word in words
        ]
        lengths = np.fromiter(map(len, word_bytes), np.int64, len(word_bytes))
        flat_bytes = np.frombuffer(b"".join(word_bytes), np.uint8)
        last_idx = lengths.cumsum() - 1
        symbols = self._inner_ids[flat_bytes]
        symbols[last_idx] = np.where(
            special_ids < 0, self._last_ids[flat_bytes[last_idx]], special_ids
        )
        return self._merges.apply(symbols, lengths)


def encode(text: Column, tokenizer: WordTokenizer) -> Column:
    """Encode each text as token ids, deterministically and without truncation.

    Null, empty and blank texts yield no ids, and empty input produces empty output. Special tokens
    are not added, but those already in the text are mapped to their ids. Invalid UTF-8 is decoded
    as the replacement character. Pairs of equal rank are merged left to right.
    """
    get_tokenizer = broadcast_model(tokenizer)
    return map_texts(
        text, lambda texts: get_tokenizer().encode_batch(texts), "array<int>"
    )


def decode(ids: Column, tokenizer: WordTokenizer) -> Column:
    """Decode ids into space-separated vocabulary tokens. Null input returns null."""
    get_tokenizer = broadcast_model(tokenizer)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return get_tokenizer().decode_batch(batch)

    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(text: Column, tokenizer: WordTokenizer) -> Column:
    """Combine :func:`encode` and :func:`decode`, returning the struct ``(packed_ids, decoded)``.

    ``packed_ids`` are little-endian unsigned 32-bit integers.
    """
    get_tokenizer = broadcast_model(tokenizer)

    def round_trip_batch(texts: list[bytes]) -> pa.Array:
        ids = get_tokenizer().encode_batch(texts)
        ids_by_text = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )[1:-1]
        packed_ids = pa.array(
            [text_ids.tobytes() for text_ids in ids_by_text], pa.binary()
        )
        decoded = get_tokenizer().decode_batch(ids)
        return pa.StructArray.from_arrays(
            [packed_ids, decoded], ["packed_ids", "decoded"]
        )

    return map_texts(text, round_trip_batch, "packed_ids binary, decoded string")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: Latin-1 if visible, otherwise a code point from U+0100 up."""
    placeholders = map(chr, count(256))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]


def _is_unassigned_in_unicode_3_2(character: str) -> bool:
    return unicodedata.ucd_3_2_0.category(character) == "Cn"


def _drop_overlapping_boundaries(boundaries: np.ndarray) -> np.ndarray:
    """Keep every other boundary in a consecutive run, as in ``aaaa``, so merges do not overlap."""
    is_run_start = np.diff(boundaries, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, boundaries, 0))
    return boundaries[(boundaries - run_starts) % 2 == 0]


def _gather_and_concat(
    lists: pa.Array, indices: pa.Array, offsets: pa.Array | list[int]
) -> pa.Array:
    """Gather lists by index and concatenate each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _json_contains(given: object, wanted: object) -> bool:
    """Check whether a JSON value recursively contains ``wanted``, treating falsy values as equal."""
    if isinstance(wanted, dict):
        return isinstance(given, dict) and all(
            _json_contains(given.get(k), v) for k, v in wanted.items()
        )
    if isinstance(wanted, list):
        return len(given or ()) == len(wanted) and all(
            map(_json_contains, given, wanted)
        )
    return given == wanted or not (given or wanted)
