"""Per-task BPE codec: encode text to packed token IDs, decode it, and repair chunk boundaries."""

import json
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cliptrail.llm import blocks as B
from cliptrail.llm.merges import PlainWordEncoder

# The (end offset, packed token IDs) of each independently encoded chunk of a text.
Chunks = Sequence[tuple[int, bytes]]

ID = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 2048
_INITIAL_WINDOW_SIZE = 2
_PROBE_TEXT = "It's  a\ttest,\n\n42 ÉTÉ... <|endoftext|> x   y \n".encode()


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets where whitespace follows non-whitespace. No token crosses these."""
    is_space = (data == 32) | (data - np.uint8(9) <= 4)
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Skip offsets preceded by a character from a Unicode range that contains non-ASCII whitespace.
    second_last, third_last = (
        data[np.maximum(starts - lag, 0)].astype(np.int32) for lag in (2, 3)
    )
    is_ambiguous = (second_last == 0xC2) | np.isin(
        third_last << 8 | second_last, (0xE19A, 0xE280, 0xE281, 0xE380)
    )
    return starts[~is_ambiguous]


class Codec:
    """Tokenizer wrapper with truncation, padding and added special tokens disabled.

    Token IDs are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words: dict[bytes, bytes] = {}

    @cached_property
    def _plain(self) -> PlainWordEncoder | None:
        definition = json.loads(self._definition)
        return (
            PlainWordEncoder(definition) if PlainWordEncoder.fits(definition) else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def check(self) -> None:
        """Validate that encoding word by word gives the same token IDs as encoding a full text."""
        definition = json.loads(self._definition)
        is_supported = definition["pre_tokenizer"] and not definition["model"].get(
            "dropout"
        )
        if not is_supported or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != self._encode_whole(_PROBE_TEXT):
            raise ValueError(
                "the tokenizer must be deterministic and split at white space"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to packed token IDs. Merges are computed once per distinct word."""
        data, text_offsets = B.flat_bytes(texts)
        word_offsets = B.distinct(np.concatenate([word_starts(data), text_offsets]))
        words = B.binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = B.flat_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return B.binary_column(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def join_all(self, texts: Sequence[tuple[bytes, Chunks]]) -> list[bytes]:
        """Assemble each text's token IDs from its encoded chunks.

        A chunk boundary may fall inside a token. The surrounding words are re-encoded in a growing
        window until both ends of the new IDs match the IDs they replace. The initial windows for
        all boundaries are encoded in a single call.
        """
        boundaries_by_text = [
            _Joins(text, chunks) if len(chunks) > 1 else None for text, chunks in texts
        ]
        slices = [
            s
            for boundaries in filter(None, boundaries_by_text)
            for s in boundaries.first_tries()
        ]
        initial_ids = iter(
            self.encode(pa.array(slices, pa.binary())).to_numpy(zero_copy_only=False)
        )
        return [
            (
                self._repair(boundaries, chunks, initial_ids)
                if boundaries
                else chunks[0][1]
            )
            for boundaries, (_, chunks) in zip(boundaries_by_text, texts, strict=True)
        ]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row to text, keeping special tokens and skipping out-of-vocabulary IDs."""
        data, offsets = B.flat_bytes(packed_ids)
        if (offsets % ID.itemsize).any():
            raise ValueError("packed ids must be whole 32-bit integers")
        ids, offsets = data.view(ID), offsets // ID.itemsize
        if self._tokenizer.decoder is None and not self._tokens.null_count:
            if ids.max(initial=0) < len(self._tokens):
                return pc.binary_join(
                    B.list_column(self._tokens.take(ids), offsets), " "
                )
        rows = (row.tolist() for row in np.split(ids, offsets[1:-1]))
        texts = (self._tokenizer.decode(row, skip_special_tokens=False) for row in rows)
        return pa.array(texts, pa.string())

    def _repair(
        self, boundaries: "_Joins", chunks: Chunks, initial_ids: Iterator[bytes]
    ) -> bytes:
        ids = bytearray(chunks[0][1])
        for (low, split, high), (end, next_ids) in zip(
            boundaries.first_windows, chunks[1:], strict=True
        ):
            left_ids = next(initial_ids)
            right_ids = next(initial_ids)
            window_ids = next(initial_ids)
            radius = _INITIAL_WINDOW_SIZE
            while True:
                left_matches = ids.endswith(left_ids) and window_ids.startswith(
                    left_ids[: ID.itemsize]
                )
                right_matches = next_ids.startswith(right_ids) and window_ids.endswith(
                    right_ids[-ID.itemsize :]
                )
                if (left_matches or low == 0) and (right_matches or high == end):
                    break
                radius *= 2
                ((low, _, high),) = boundaries.windows([(split, end)], radius)
                left_ids, right_ids, window_ids = map(
                    self._encode_whole, boundaries.sides(low, split, high)
                )
            del ids[len(ids) - len(left_ids) if low else 0 :]
            ids += window_ids + (next_ids[len(right_ids) :] if high < end else b"")
        return bytes(ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._plain:
            return self._look_up(words)
        is_plain, ids = self._plain.encode(words)
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(ids) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays([ids, self._look_up(words.filter(~is_plain))]).take(
            indices
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Encode distinct words with the underlying tokenizer, caching the results."""
        distinct_words = words.to_numpy(zero_copy_only=False).tolist()
        if len(self._words) > WORD_CACHE_SIZE:
            self._words.clear()
        cache_misses = [word for word in distinct_words if word not in self._words]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        return pa.array([self._words[word] for word in distinct_words], pa.binary())

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID).tobytes()

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ID.itemsize
        )
        packed_ids = B.binary_column(np.array(encoding.ids, ID), offsets)
        self._words.update(
            zip(words, packed_ids.to_numpy(zero_copy_only=False), strict=True)
        )


class _Joins:
    """A text's chunk boundaries and the word-aligned windows around them."""

    def __init__(self, text: bytes, chunks: Chunks):
        word_offsets = word_starts(np.frombuffer(text, np.uint8))
        self._text = text
        self._starts = np.concatenate([[0], word_offsets, [len(text)]])
        self.first_windows = self.windows(
            [*pairwise(end for end, _ in chunks)], _INITIAL_WINDOW_SIZE
        )

    def windows(self, spans: Sequence[tuple[int, int]], radius: int) -> list[list[int]]:
        """Map each (split, end) chunk to a (low, split, high) window of `radius` words per side."""
        (splits, ends), starts = np.transpose(spans), self._starts
        lows = starts.take(starts.searchsorted(splits) - radius, mode="clip")
        highs = starts.take(
            starts.searchsorted(splits, "right") - 1 + radius, mode="clip"
        )
        return np.transpose([lows, splits, np.minimum(highs, ends)]).tolist()

    def sides(self, low: int, split: int, high: int) -> tuple[bytes, bytes, bytes]:
        """Return the text before the split point, the text after it, and the full window."""
        return self._text[low:split], self._text[split:high], self._text[low:high]

    def first_tries(self) -> list[bytes]:
        return [
            text_slice
            for window in self.first_windows
            for text_slice in self.sides(*window)
        ]
