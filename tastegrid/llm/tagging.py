"""Tag texts of any length by decoding overlapping windows in batches and merging them into one tag sequence per text."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastegrid.llm import tagger

WINDOW_CHARS = 512
OVERLAP_CHARS = 64
_STRIDE = WINDOW_CHARS - OVERLAP_CHARS
_BATCH_WINDOWS = 768
_PADDING = ord(" ")


class Span(NamedTuple):
    """A labelled span with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """A trained tagger with the span ``kinds`` it predicts and the valid ``lengths`` for each kind."""

    kinds: tuple[str, ...] = ()
    lengths: tuple[range, ...] = ()
    weights: tagger.Weights | None = None

    def find(self, texts: Iterable[str]) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with its spans. Texts are tagged independently, and an untrained model finds no spans."""
        batch, n_windows = [], 0
        for text in texts:
            n_windows += len(text) // _STRIDE + 1
            if batch and n_windows > _BATCH_WINDOWS:
                yield from zip(batch, self._find_together(batch), strict=True)
                batch, n_windows = [], len(text) // _STRIDE + 1
            batch.append(text)
        yield from zip(batch, self._find_together(batch), strict=True)

    def _find_together(self, texts: Sequence[str]) -> list[list[Span]]:
        if self.weights is None or not texts:
            return [[] for _ in texts]
        windows = [_split_into_windows(text) for text in texts]
        stacked = np.concatenate(windows)
        batches = np.array_split(stacked, -(-len(stacked) // _BATCH_WINDOWS))
        tags = np.concatenate(
            [
                tagger.decode(self.weights, np.ascontiguousarray(batch.T)).T
                for batch in batches
            ]
        )
        tags_by_text = np.split(
            tags,
            np.cumsum([len(text_windows) for text_windows in windows[:-1]], dtype=int),
        )
        return [
            self._spans(window_tags, len(text))
            for text, window_tags in zip(texts, tags_by_text, strict=True)
        ]

    def _spans(self, window_tags: np.ndarray, length: int) -> list[Span]:
        spans = (
            decode_spans(merge_window_tags(window_tags)[:length])
            if window_tags.any()
            else ()
        )
        return [
            Span(self.kinds[kind], start, end)
            for kind, start, end in spans
            if end - start in self.lengths[kind]
        ]


def encode_padded(text: str, length: int) -> np.ndarray:
    """Encode a text and right-pad it with spaces to ``length``."""
    codes = np.full(length, _PADDING, np.uint8)
    codes[: len(text)] = tagger.encode(text)
    return codes


def _split_into_windows(text: str) -> np.ndarray:
    n_windows = max(-(-(len(text) - OVERLAP_CHARS) // _STRIDE), 1)
    return sliding_window_view(
        encode_padded(text, n_windows * _STRIDE + OVERLAP_CHARS), WINDOW_CHARS
    )[::_STRIDE]


def merge_window_tags(
    window_tags: np.ndarray, overlap: int = OVERLAP_CHARS
) -> np.ndarray:
    """Merge the tags of a text's consecutive windows into one sequence.

    Adjacent windows are spliced at a character where their tags agree, as close as possible to the middle of the
    overlap, where both have context. This avoids truncating or duplicating a span that crosses a window boundary.
    """
    stride = window_tags.shape[1] - overlap
    is_mismatch = window_tags[:-1, stride:] != window_tags[1:, :overlap]
    splice_offsets = (
        np.abs(np.arange(overlap) - overlap // 2) + overlap * is_mismatch
    ).argmin(axis=1)
    merged = np.empty(len(window_tags) * stride + overlap, window_tags.dtype)
    for i, (tags, offset) in enumerate(
        zip(window_tags, [0, *splice_offsets], strict=True)
    ):
        merged[i * stride + offset : (i + 1) * stride + overlap] = tags[offset:]
    return merged


def decode_spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (kind index, start, end) for each span in a BIO tag sequence."""
    kinds = (tags.astype(np.int16) + 1) // 2
    bounds = np.flatnonzero(
        (np.diff(kinds, prepend=0, append=0) != 0) | np.append(tags % 2 == 1, False)
    ).tolist()
    return [
        (int(kinds[start]) - 1, start, end)
        for start, end in zip(bounds, bounds[1:], strict=False)
        if kinds[start]
    ]
