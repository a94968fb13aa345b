"""Word tokenization with code point offsets, and feature extraction for sequence tagging."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from belfry.llm import arrays

TEMPLATES = ("word", "stem", "suffix", "previous", "next")

_STEM_LETTERS, _SUFFIX_LETTERS = 5, 3


class WordTokens:
    """The tokens (runs of letters, digits and combining marks) in a batch of non-null texts.

    Attributes:
        words: Case-insensitive hash of each token.
        stems: Hash of each token's fixed-length prefix, or the word hash for short tokens.
        owners: Index of the text that each token belongs to.
        offsets: Index of each text's first token, followed by the total token count.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, _ = arrays.text_bytes(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        self._letters = _case_folding_table().take(code_points)
        self._limits = arrays.counts_to_offsets(pc.utf8_length(texts).to_numpy())
        self._starts, self._ends, self.offsets = arrays.find_true_runs(
            self._letters != 0, self._limits
        )
        self.owners = arrays.owners(self.offsets)
        self.words = self._hash(self._starts, self._ends)
        long_tokens = np.flatnonzero(self._ends - self._starts > _STEM_LETTERS)
        self.stems = self.words.copy()
        self.stems[long_tokens] = ~self._hash(
            self._starts[long_tokens], self._starts[long_tokens] + _STEM_LETTERS
        )

    def features(self) -> np.ndarray:
        """Return hashed features with one row per entry in `TEMPLATES` and one column per token."""
        values = [
            self.words,
            self.stems,
            self._hash(
                np.maximum(self._ends - _SUFFIX_LETTERS, self._starts), self._ends
            ),
            self.neighbours(-1),
            self.neighbours(1),
        ]
        return np.stack(
            [value + template_index for template_index, value in enumerate(values)]
        )

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the word hash at `offset` tokens from each token, or 0 if outside its text."""
        indices = np.arange(len(self.words)) + offset
        in_bounds = (indices >= self.offsets[self.owners]) & (
            indices < self.offsets[self.owners + 1]
        )
        return np.roll(self.words, -offset) * in_bounds

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return, for each text, the `start` and `end` of each run of tokens selected by `mask`."""
        run_starts, run_ends, offsets = arrays.find_true_runs(mask, self.offsets)
        text_starts = self._limits[self.owners[run_starts]]
        starts = self._starts[run_starts] - text_starts
        ends = self._ends[run_ends - 1] - text_starts
        return arrays.span_lists(offsets, starts, ends)

    def start_within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens that start within one of their text's `spans`."""
        counts = pc.list_value_length(spans).fill_null(0).to_numpy()
        text_starts = np.repeat(self._limits[:-1], counts)
        text_ends = np.repeat(self._limits[1:], counts)
        starts, ends = (
            np.clip(
                text_starts + bounds.fill_null(0).to_numpy(), text_starts, text_ends
            )
            for bounds in spans.flatten().flatten()
        )
        return arrays.coverage_mask(
            starts, np.maximum(starts, ends), len(self._letters)
        )[self._starts]

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        width = self._letters.itemsize
        return arrays.hash_spans(
            self._letters.view(np.uint8), starts * width, ends * width
        )


@cache
def _case_folding_table() -> np.ndarray:
    """Map each code point to a 16-bit code for its lowercase form, or 0 for non-word characters."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    folded = np.zeros(sys.maxunicode + 1, np.uint16)
    for match in regex.finditer(
        r"[\p{L}\p{N}\p{M}]+", all_code_points.decode("utf-32-le", "replace")
    ):
        lower = np.frombuffer(
            pc.utf8_lower(match[0]).as_py().encode("utf-32-le"), "<u4"
        )
        folded[match.start() : match.end()] = lower % 0xFFFF + 1
    return folded
