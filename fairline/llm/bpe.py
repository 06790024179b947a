"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Each task splits a batch of texts into pieces with ``fairline.llm.pretokenizer``, looks the pieces
up in a bounded cache, and applies BPE merges only to the cache misses.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, get, length, substr

from fairline.functions.columns import ColumnOrName
from fairline.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    from_byte_buffer,
    to_list_array,
    to_byte_buffer,
    split_in_chunks,
    offsets_to_parent_indices,
    release_memory_after,
    chunk_by_size,
    rebatch_texts,
)
from fairline.llm.frames import sanitize_utf8, expand_struct
from fairline.llm.pretokenizer import pretokenizer

MAX_CACHED_PIECES = 1 << 17
# Pieces up to this size use the vectorized merge, one merge per piece per iteration.
# Longer pieces use a heap.
SHORT_PIECE_BYTES = 64
_NO_MERGE = (1 << 31) - 1


class Vocabulary:
    """BPE tokens ordered by rank. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = pc.binary_length(self.tokens).to_numpy()
        self._byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (self.ranks[token[:split]] << 32 | self.ranks[token[split:]], rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (_NO_MERGE << 32, _NO_MERGE)]
        ).T.copy()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls(
            [tokens.get(rank, b"") for rank in range(max(tokens, default=0) + 1)]
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def merge_short(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for a batch of pieces using vectorized merges.

        Each iteration merges the leftmost lowest-ranked pair in every piece.
        """
        data, byte_offsets = to_byte_buffer(pieces)
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        sizes = np.diff(byte_offsets)
        ranks = self._rank_of(ids, np.roll(ids, -1))
        final_ids = np.full(len(data), -1, np.int32)
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            active = np.repeat(can_merge, sizes)
            final_ids[positions[~active]] = ids[~active]
            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left], active[left + 1] = ranks[left], False
            ids = ids[active]
            positions = positions[active]
            ranks = ranks[active]
            sizes = sizes[can_merge] - 1
            left += sizes_to_offsets(sizes)[:-1] - offsets[:-1][can_merge]
            changed = np.concatenate([left - 1, left])
            ranks[changed] = self._rank_of(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )
        starts = np.flatnonzero(final_ids >= 0)
        return to_list_array(final_ids[starts], np.searchsorted(starts, byte_offsets))

    def merge_long(self, piece: bytes) -> list[int]:
        """Return the token ids for one piece in O(n log n) time.

        Tokens form a doubly linked list indexed by their starting byte offset.
        """
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (stop := next_start[next_start[start]]) <= size:
                if (rank := self.ranks.get(piece[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, next_start[start], stop))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self.ranks[piece[i:stop]]
            for i, stop in enumerate(next_start[:size])
            if stop
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = sizes_to_offsets(_list_lengths(id_lists))
        data, byte_offsets = to_byte_buffer(
            self.tokens.take(ids.clip(0, len(self) - 1))
        )
        invalid_cumsum = np.searchsorted(
            np.flatnonzero((ids < 0) | (ids >= len(self))), list_offsets
        )
        decoded = pc.if_else(
            np.diff(invalid_cumsum) == 0,
            from_byte_buffer(data, byte_offsets[list_offsets]),
            None,
        )
        return decoded.cast(pa.binary())

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pc.dictionary_encode(pa.array(left << 32 | right))
        unique_pairs = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._pairs, unique_pairs)
        ranks = np.where(
            self._pairs[indices] == unique_pairs, self._merged[indices], _NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]


class Encoder:
    """BPE encoder for batches of texts. Each task gets its own copy, and thus its own cache.

    The cache is initialized with the vocabulary, since a token encodes to itself. Once full, it
    stops accepting entries without evicting any, because the frequent pieces are cached by then.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.splitter = pretokenizer()
        ranks = np.arange(len(vocabulary) + 1, dtype=np.int32)
        self.pieces = vocabulary.tokens
        self.ids = to_list_array(ranks[:-1], ranks)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        return split_in_chunks(self._encode, texts)

    def _encode(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.splitter.piece_starts(data, text_offsets)
        pieces = from_byte_buffer(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(starts, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        cache_indices = np.array(pc.index_in(pieces, self.pieces).fill_null(-1))
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        short_misses, long_misses = (
            np.flatnonzero((cache_indices < 0) & (is_long == flag))
            for flag in (False, True)
        )
        long_ids = [
            self.vocabulary.merge_long(piece)
            for piece in pieces.take(long_misses).to_pylist()
        ]
        short_ids = self.vocabulary.merge_short(pieces.take(short_misses))
        ids = pa.concat_arrays([self.ids, short_ids, pa.array(long_ids, self.ids.type)])
        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = np.arange(len(self.ids), len(ids))
        if len(self.pieces) < len(self.vocabulary) + MAX_CACHED_PIECES:
            self.pieces, self.ids = (
                pa.concat_arrays([self.pieces, pieces.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``token_offsets`` (each token's starting byte).

    With ``round_trip``, also add ``decoded``, the result of ``decode`` on the ids, computed in the
    same Python worker. Null or empty text produces no tokens. Special tokens are not supported and
    are encoded as ordinary text. Texts of any length are encoded in full. Rows are encoded
    independently, so duplicates get the same ids and empty input produces empty output.
    """
    encoder = Encoder(vocabulary)
    schema = "token_ids array<int>, token_offsets array<int>"

    @arrow_udf(f"{schema}, decoded binary" if round_trip else schema)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, list_offsets in map(
            encoder, rebatch_texts(release_memory_after(batches))
        ):
            starts = sizes_to_offsets(vocabulary.sizes[ids])
            token_offsets = (
                starts[:-1]
                - starts[list_offsets][offsets_to_parent_indices(list_offsets)]
            ).astype(np.int32)
            columns = {
                "token_ids": to_list_array(ids, list_offsets),
                "token_offsets": to_list_array(token_offsets, list_offsets),
            }
            if round_trip:
                columns["decoded"] = vocabulary.decode(columns["token_ids"])
            yield pa.record_batch(columns).to_struct_array()

    return expand_struct(docs_df, encode_texts(sanitize_utf8("text")))


def decode(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to bytes, which may not be valid UTF-8 for a partial text.

    A null list is treated as empty. The result is null if any id is null or out of vocabulary.
    """

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in release_memory_after(batches):
            for chunk in chunk_by_size(_list_lengths(id_lists), SLICE_BYTES):
                yield vocabulary.decode(id_lists[chunk])

    return decode_ids(token_ids)


def decode_span(start_token: Column, end_token: Column) -> Column:
    """Return the bytes of an encoded row's tokens in the 0-based range [start_token, end_token).

    Slices ``text`` at ``token_offsets``, so neither the vocabulary nor a Python UDF is needed. A
    null or out-of-range index is treated as the end of the text.
    """
    data = sanitize_utf8("text").cast("binary")
    start, end = (
        coalesce(get("token_offsets", index), length(data))
        for index in (start_token, end_token)
    )
    return substr(data, start + 1, end - start)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
