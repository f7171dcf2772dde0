"""Vectorized byte-level BPE encoding of all plain words in a block.

Most words in a corpus are rare, so caching them has little benefit. A plain word contains only
common letters and punctuation, which standard tokenizers normalize and split with simple rules.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cliptrail.llm import blocks as B

# Precomposed Latin and Cyrillic letters whose lowercase form is a single character.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
# ASCII punctuation, excluding the characters that start contractions and special tokens.
PUNCTUATION = r"!-&(-/:;=-@\[-`{-~"
_PLAIN_WORD_PATTERN = f"^[ \n]?[{LETTERS}{PUNCTUATION}]{{1,32}}$"
# Tokenizer pipeline steps whose effect on plain words is known.
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_SPLIT_WITHOUT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASSES = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b > 127 or chr(b).isalpha() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
_DIRECTORY_BITS = 18


class MergeTable:
    """Lookup table of BPE merges (left ID, right ID, merged ID). Earlier merges take priority."""

    def __init__(self, merges: np.ndarray):
        hashes = _hash_pairs(merges[:, 0], merges[:, 1])
        self._merged = merges[:, 2]
        # For duplicate pairs, the last entry takes precedence.
        order = np.lexsort((-np.arange(len(hashes)), hashes))
        self._codes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._ranks = np.append(order, len(merges)).astype(np.int32)
        prefixes = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._codes, prefixes)

    def apply(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each piece's merged token IDs, right-padded with -1 to its original length.

        Pieces are processed longest first. Each merges its lowest-rank pair (leftmost on ties) and
        is then batched with the pieces of its new length.
        """
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        ids = np.full(len(symbols), -1, np.int32)
        offsets, pieces = starts[:0], np.empty((0, sizes.max(initial=0)), np.int32)
        for size in range(pieces.shape[1], 0, -1):
            columns = np.arange(size)
            new_offsets = starts[sizes == size]
            offsets = np.concatenate([offsets, new_offsets])
            pieces = np.concatenate([pieces, symbols[new_offsets[:, None] + columns]])
            if size == 1:
                ids[offsets] = pieces[:, 0]
                break
            ranks = self._rank(pieces[:, :-1], pieces[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == len(self._merged)
            ids[offsets[done, None] + columns] = pieces[done]
            offsets, pieces, merge_pos, min_ranks = (
                arr[~done] for arr in (offsets, pieces, merge_pos, min_ranks)
            )
            pieces = np.where(
                columns[:-1] < merge_pos[:, None], pieces[:, :-1], pieces[:, 1:]
            )
            pieces[np.arange(len(merge_pos)), merge_pos] = self._merged[min_ranks]
        return ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if the pair is not found."""
        hashes = _hash_pairs(left, right).ravel()
        slots = self._directory[(hashes >> 64 - _DIRECTORY_BITS).view(np.int64)]
        pending = np.flatnonzero(self._codes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._codes[slots[pending]] < hashes[pending]]
        return self._ranks[np.where(self._codes[slots] == hashes, slots, -1)].reshape(
            left.shape
        )


class PlainWordEncoder:
    """Encodes plain words according to a parsed tokenizer definition, which must satisfy `fits`."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._inner, self._final = (
            np.array([vocab[char + suffix] for char in _bytes_to_unicode()], np.int32)
            for suffix in ("", word_suffix)
        )
        self._lower = _LOWERCASE_NORMALIZER in _steps(definition["normalizer"])
        self._keeps_spaces = _SPLIT_WITHOUT_SPACES not in _steps(
            definition["pre_tokenizer"]
        )

    @staticmethod
    def fits(definition: dict) -> bool:
        """Check for byte-level BPE with supported steps and no added token resembling a plain word."""
        model, (*leading_steps, last_step) = definition["model"], _steps(
            definition["pre_tokenizer"]
        ) or [{}]
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        supported = [
            {"type": "NFC"},
            _LOWERCASE_NORMALIZER,
            *([_WHITESPACE_NORMALIZER] if leading_steps else []),
        ]
        return (
            model.get("type", "BPE") == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and last_step.get("type") == "ByteLevel"
            and not last_step["add_prefix_space"]
            and leading_steps
            == ([] if last_step.get("use_regex", True) else [_SPLIT_WITHOUT_SPACES])
            and all(step in supported for step in _steps(definition["normalizer"]))
            and all(
                "<" in token["content"] for token in definition.get("added_tokens", ())
            )
            and all(
                char + suffix in model["vocab"]
                for char in _bytes_to_unicode()
                for suffix in suffixes
            )
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a boolean mask of the plain words and the packed token IDs for those words."""
        # Skip UTF-8 validation, since invalid bytes cannot match the pattern.
        words = words.view(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_words = words.filter(is_plain)
        if not self._keeps_spaces:
            plain_words = pc.ascii_ltrim(plain_words, " \n")
        data, bounds = B.flat_bytes(
            pc.utf8_lower(plain_words) if self._lower else plain_words
        )
        byte_classes = _BYTE_CLASSES[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        is_boundary[bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        symbols = self._inner[data]
        symbols[piece_bounds[1:] - 1] = self._final[data[piece_bounds[1:] - 1]]
        ids = self._table.apply(symbols, piece_bounds)
        token_positions = np.flatnonzero(ids >= 0)
        packed = B.binary_column(
            ids[token_positions].astype("<u4"),
            4 * np.searchsorted(token_positions, bounds),
        )
        return is_plain.to_numpy(zero_copy_only=False), packed


def _steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers", stage.get("pretokenizers", [stage])) if stage else []
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise U+0100 onward."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(b) if chr(b).isprintable() and b != 32 else next(fallback_chars)
        for b in range(256)
    ]


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return B.mix((left.astype(np.int64) << 32 | right).view(np.uint64))
