"""Encode and decode text with a SentencePiece BPE vocabulary.

The sentencepiece library loads the model and normalises text. This module applies the BPE merges
and validates the results against the library.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wattledger.llm.batches import MEBIBYTE, to_list_array, offsets

SPACE_MARK = "▁"

_MAX_CACHE_BYTES = 16 * MEBIBYTE
_MERGE_CACHE_SCHEMA = pa.schema(
    {"segment": pa.large_string(), "ids": pa.list_(pa.int32())}
)


class LibraryMismatchError(ValueError):
    """Raised when a result differs from the library's, for example with a non-BPE vocabulary."""


def apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    """Merge adjacent symbols, highest score first and leftmost on ties, until no pair is a piece.

    Candidate spans are kept in a heap. An entry is stale once either of its symbols is merged.
    """
    size = len(text)
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    pairs = ((scores.get(text[start : start + 2]), start) for start in range(size - 1))
    heap = [
        (-score, start, start + 1, start + 2)
        for score, start in pairs
        if score is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start > 0 and (score := scores.get(text[starts[start] : end])) is not None:
            heappush(heap, (-score, starts[start], start, end))
        if end < size and (score := scores.get(text[start : ends[end]])) is not None:
            heappush(heap, (-score, start, end, ends[end]))
    return [text[start : ends[start]] for start in range(size) if ends[start]]


class PieceCodec:
    """Encoder and decoder for one model, operating on Arrow batches of texts or token ID lists.

    Every `check_every`-th row of a batch, starting with the first, is checked against the library.
    """

    def __init__(self, model: bytes, check_every: int) -> None:
        self.check_every = check_every
        processor = self.library = SentencePieceProcessor(model_proto=model)
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(None)
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._remembered = _MERGE_CACHE_SCHEMA.empty_table()

        # Lookup table of character pairs adjacent in some piece, indexed by their low 11 bits.
        self._may_join = np.zeros((2048, 2048), bool)
        for left, right in set(chain.from_iterable(map(pairwise, self.ids))):
            self._may_join[ord(left) & 2047, ord(right) & 2047] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs.

        A merge cannot span two characters that are never adjacent in a piece. Texts are split at
        those boundaries, and each distinct segment is encoded once.
        """
        raw_texts = texts.to_pylist()
        segments, bounds = self._segments(
            [self.library.normalize(text) for text in raw_texts]
        )
        dict_array = segments.dictionary_encode()
        encoded_segments = self._encode_segments(dict_array.dictionary).take(
            dict_array.indices
        )
        encoded = to_list_array(
            encoded_segments.offsets.to_numpy()[bounds], encoded_segments.values
        )
        if not self.byte_ids:
            encoded = self._with_unknown_runs_joined(encoded)
        for row in range(0, len(raw_texts), self.check_every):
            _check_matches_library(
                encoded[row].values.to_numpy().tolist(),
                self.library.encode(raw_texts[row]),
            )
        return encoded

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each ID list, falling back to the library for special IDs or invalid UTF-8."""
        texts = [self._decode_one(ids.values) for ids in encoded]
        for row in range(0, len(texts), self.check_every):
            _check_matches_library(
                texts[row], self.library.decode(encoded[row].values.to_numpy().tolist())
            )
        return texts

    def _segments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all segments with the index of each text's first segment."""
        joined = "".join(texts)
        text_starts = offsets([len(text) for text in texts])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32) & 2047
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.ravel().take(codes[:-1] << 11 | codes[1:])
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        content = (joined + " ").encode()
        character_starts = np.flatnonzero(
            np.frombuffer(content, np.uint8) & 0xC0 != 0x80
        )
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(character_starts[boundaries]),
            pa.py_buffer(content),
        )
        return segments, np.searchsorted(boundaries, text_starts)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode distinct segments, caching the first ones seen as they tend to be frequent."""
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["segment"], segments)
        )
        cache_misses = segments.filter(
            pc.invert(pc.is_in(segments, cache_hits["segment"]))
        )
        segment_texts = cache_misses.to_numpy(zero_copy_only=False)
        ids = [
            self._piece_ids(apply_bpe_merges(segment, self.scores))
            for segment in segment_texts
        ]
        new_entries = pa.table([cache_misses, ids], schema=_MERGE_CACHE_SCHEMA)
        if self._remembered.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries]
            ).combine_chunks()
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .take(pc.index_in(segments, lookup["segment"]))
            .combine_chunks()
        )

    def _piece_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self.library.unk_id())
        return ids

    def _with_unknown_runs_joined(self, encoded: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown IDs within each text, for models without byte fallback."""
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()
        follows_unknown = np.append(False, ids == self.library.unk_id())
        follows_unknown[bounds] = False
        keep_mask = ~(follows_unknown[:-1] & (ids == self.library.unk_id()))
        return to_list_array(offsets(keep_mask)[bounds], ids[keep_mask])

    def _decode_one(self, ids: pa.Array) -> str:
        surfaces = self._surfaces.take(ids)
        if len(ids) and not surfaces.null_count:
            # Use the library to detect whether normalisation added the first piece's leading space.
            first_piece = self.library.decode([ids[0].as_py()])
            has_dummy_prefix = surfaces[0].as_py() == f" {first_piece}".encode()
            try:
                return str(
                    surfaces.buffers()[2][
                        has_dummy_prefix : surfaces.total_values_length
                    ],
                    "utf-8",
                )
            except UnicodeDecodeError:
                pass
        return self.library.decode(ids.to_pylist())


def _check_matches_library(actual: object, expected: object) -> None:
    if actual != expected:
        raise LibraryMismatchError(
            "the result differs from the sentencepiece library's"
        )
