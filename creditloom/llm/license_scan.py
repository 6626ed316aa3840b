"""Licence detection: winnowed fingerprints select candidates, and a banded alignment scores them.

Fingerprints shared by a text and a template are chained in text order, and the alignment band
follows the chain. A licence is therefore still one match if a paragraph was inserted or deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import changes, mix, concat_ranges
from creditloom.llm.license_texts import (
    PROPRIETARY,
    SPDX_TAG,
    TEMPLATES,
    Template,
    parse_spdx_expression,
)
from creditloom.llm.texts import TextBuffer, TokenSpans, map_texts
from creditloom.sources.storage import Folder

# Any run of NGRAM_WORDS + WINNOW_WINDOW - 1 words from a template contains one of its fingerprints.
NGRAM_WORDS = 3
WINNOW_WINDOW = 4

# Maximum drift of an alignment from its fingerprint's diagonal, in words, and the alignment scores.
MAX_BAND_WIDTH = 16
MATCH, MISMATCH, GAP = 2, -1, -1

# Penalty, in hits, for a chain that jumps outside its band.
JUMP_COST = 2

# "All rights reserved" within this many words of a licence grant is part of its copyright line.
MAX_GRANT_DISTANCE = 250

# The index is sent to every task, so larger template sets are rejected.
MAX_TEMPLATE_WORDS = 2_000_000
MAX_TEMPLATE_BYTES = 32 << 20
FILTER_BITS = 20

MATCHES_SCHEMA = """array<struct<license: string, coverage: double, start: bigint, stop: bigint,
    spans: array<struct<start: bigint, stop: bigint>>>>"""
_SPAN_FIELDS = [("start", pa.int64()), ("stop", pa.int64())]
_MATCH_FIELDS = [("license", pa.string()), ("coverage", pa.float64()), *_SPAN_FIELDS]
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([*_MATCH_FIELDS, ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))])
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, distinct `licenses`, highest `coverage`, and all `matches`.

    Case, punctuation and line breaks are ignored. A match's `coverage` is the fraction of template
    words found, and its `spans` locate those words as 0-based code point offsets with an exclusive
    `stop`. A match tolerates insertions of up to half the template's length. Among overlapping
    matches, the highest alignment score is kept, with ties broken by coverage, then template order.
    An SPDX tag produces one match per licence in its expression. "All rights reserved" counts as a
    licence only if no licence grant is nearby.

    A null or empty text has no matches and coverage 0. Texts are never truncated, and each row is
    scanned independently. Other columns are ignored, and an empty input returns no rows.
    """
    index = TemplateIndex.build(
        [Template(*template) for template in templates], min_coverage
    )
    scanned = docs.select(
        "doc_id", map_texts(F.col("text"), index.scan, MATCHES_SCHEMA).alias("matches")
    )
    return scanned.selectExpr(
        "doc_id",
        "array_sort(array_distinct(matches.license)) AS licenses",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "matches",
    )


def read_templates(folder: Folder) -> list[Template]:
    """Read full licence texts from a folder of UTF-8 files named `<licence>.txt`."""
    names = [name for (name,) in folder.matches("*.txt")]
    if not names or sum(map(folder.size_of, names)) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Expected .txt files of at most {MAX_TEMPLATE_BYTES:,} bytes in all"
        )
    return [
        Template(name.removesuffix(".txt"), folder.read_bytes(name).decode())
        for name in names
    ]


@dataclass(frozen=True)
class Alignment:
    """An alignment of a text to a template; `words` holds the positions of the matched text words."""

    template: int
    score: int
    coverage: float
    words: np.ndarray


@dataclass(frozen=True)
class TemplateIndex:
    """An inverted index from sorted `fingerprints` to their template ids and word positions."""

    names: list[str]
    wordings: list[np.ndarray]
    key_phrases: list[list[slice]]
    fingerprints: np.ndarray
    templates: np.ndarray
    places: np.ndarray
    present: np.ndarray
    min_coverage: float

    @classmethod
    def build(cls, templates: Sequence[Template], min_coverage: float) -> TemplateIndex:
        words = _tokenize_words(
            TextBuffer.of(pa.array([t.wording for t in templates], pa.string()))
        )
        if not templates or words.counts.min() < NGRAM_WORDS:
            raise ValueError(f"Expected templates of at least {NGRAM_WORDS} words each")
        if words.offsets[-1] > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Expected at most {MAX_TEMPLATE_WORDS:,} words in all templates"
            )
        word_hashes = np.split(words.hashes(), words.offsets[1:-1])
        postings = sorted(
            (ngrams[position], template_id, position)
            for template_id, ngrams in enumerate(map(_hash_ngrams, word_hashes))
            for position in winnow(ngrams)
        )
        fingerprints, template_ids, positions = map(np.array, zip(*postings))
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        prefilter[fingerprints >> 64 - FILTER_BITS] = True
        names = [template.license for template in templates]
        phrases = [
            [_locate(phrase, template_hashes) for phrase in template.key_phrases]
            for template, template_hashes in zip(templates, word_hashes)
        ]
        return cls(
            names,
            word_hashes,
            phrases,
            fingerprints,
            template_ids,
            positions,
            prefilter,
            min_coverage,
        )

    def scan(self, texts: TextBuffer) -> pa.Array:
        """Return the licence matches in each text, ordered by start offset."""
        words = _tokenize_words(texts)
        hashes = words.hashes()
        alignments_by_text: dict[int, list[Alignment]] = {}
        for text_id, template_id, hits in self._candidates(words, hashes):
            bounds = words.offsets[text_id], words.offsets[text_id + 1]
            for chain in find_hit_chains(hits, len(self.wordings[template_id])):
                if alignment := self._align_along(chain, template_id, hashes, *bounds):
                    alignments_by_text.setdefault(text_id, []).append(alignment)
        matches = [[] for _ in range(len(texts))]
        original_words = replace(words, data=texts.data)
        for text_id, alignments in alignments_by_text.items():
            matches[text_id] += self._report(
                alignments, original_words, *texts.offsets[text_id : text_id + 2]
            )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _candidates(self, words: TokenSpans, hashes: np.ndarray) -> Iterator[tuple]:
        """Return `(text id, template id, hits)` for each text and template that share fingerprints."""
        ngrams = _hash_ngrams(hashes)
        positions = np.flatnonzero(self.present[ngrams >> 64 - FILTER_BITS])
        lo, hi = (
            np.searchsorted(self.fingerprints, ngrams[positions], side)
            for side in ("left", "right")
        )
        positions, postings = np.repeat(positions, hi - lo), concat_ranges(lo, hi - lo)
        order = np.lexsort((positions, self.templates[postings]))
        positions, postings = positions[order], postings[order]
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        template_ids = self.templates[postings]
        group_starts = np.flatnonzero(changes(template_ids, text_ids))
        hits = np.split(
            np.column_stack([positions, self.places[postings]]), group_starts[1:]
        )
        return zip(text_ids[group_starts], template_ids[group_starts], hits)

    def _align_along(
        self,
        chain: np.ndarray,
        template_id: int,
        hashes: np.ndarray,
        begin: int,
        end: int,
    ) -> Alignment | None:
        """Align the text to a template along a chain of hits, or return None if it does not match.

        A hit outside the current band starts a new segment, which is aligned in its own band.
        """
        template_hashes = self.wordings[template_id]
        band = _band_width(len(template_hashes))
        min_matches = max(self.min_coverage * len(template_hashes) - 1e-9, 1)
        anchors = []
        for text_pos, template_pos in chain.tolist():
            if (
                not anchors
                or abs(text_pos - template_pos - (anchors[-1][0] - anchors[-1][1]))
                > band
            ):
                anchors.append((text_pos, template_pos))

        template_to_text = np.full(len(template_hashes), -1)
        total_score = 0
        row = 0
        for (text_pos, template_pos), (stop, stop_row) in zip(
            anchors, [*anchors[1:], (end, len(template_hashes))]
        ):
            score, rows, matched = align_banded(
                template_hashes[row:stop_row],
                hashes[begin:stop],
                (text_pos - begin) - (template_pos - row),
                band,
                min_matches if len(anchors) == 1 else 1,
            )
            if score:
                template_to_text[row + rows] = begin + matched
                total_score = total_score + score
                row = row + rows[-1] + 1
                begin = begin + matched[-1] + 1

        matched = template_to_text[template_to_text >= 0]
        phrase_positions = (
            template_to_text[phrase] for phrase in self.key_phrases[template_id]
        )
        if len(matched) < min_matches or any(
            pos[0] < 0 or (np.diff(pos) != 1).any() for pos in phrase_positions
        ):
            return None
        return Alignment(
            template_id, total_score, len(matched) / len(template_hashes), matched
        )

    def _without_copyright_lines(self, alignments: list[Alignment]) -> list[Alignment]:
        """Drop "all rights reserved" matches near a licence grant. The input must be in text order."""
        grants = [a.words for a in alignments if self.names[a.template] != PROPRIETARY]
        grant_positions = np.concatenate([[], *grants])

        def is_near_grant(words: np.ndarray) -> bool:
            bounds = np.searchsorted(
                grant_positions,
                [words[0] - MAX_GRANT_DISTANCE, words[-1] + MAX_GRANT_DISTANCE],
            )
            return bounds[0] < bounds[1]

        return [
            alignment
            for alignment in alignments
            if self.names[alignment.template] != PROPRIETARY
            or not is_near_grant(alignment.words)
        ]

    def _report(
        self, alignments: list[Alignment], words: TokenSpans, begin: int, end: int
    ) -> Iterator[tuple]:
        """Yield match records for the text between two byte offsets, with spans in code points."""
        content = words.data[begin:end]
        continuation_offsets = np.flatnonzero(content & 0xC0 == 0x80)
        for alignment in self._without_copyright_lines(
            _drop_overlapping_alignments(alignments)
        ):
            is_start = changes(alignment.words - np.arange(len(alignment.words)))
            bounds = (
                words.starts[alignment.words[is_start]],
                words.stops[alignment.words[np.roll(is_start, -1)]],
            )
            licenses = [
                (self.names[alignment.template], np.column_stack(bounds) - begin)
            ]
            if self.names[alignment.template] == SPDX_TAG:
                licenses = [
                    (name, [span])
                    for name, span in parse_spdx_expression(
                        content, bounds[1][-1] - begin
                    )
                ]
            for name, byte_spans in licenses:
                spans = list(
                    map(
                        tuple,
                        (
                            byte_spans
                            - np.searchsorted(continuation_offsets, byte_spans)
                        ).tolist(),
                    )
                )
                yield name, alignment.coverage, spans[0][0], spans[-1][1], spans


def winnow(ngrams: np.ndarray) -> np.ndarray:
    """Return the position of each window's rightmost minimum (Schleimer, Wilkerson and Aiken, 2003).

    The window shrinks for short notices, where one changed word could invalidate every fingerprint.
    """
    window = min(WINNOW_WINDOW, max(len(ngrams) // WINNOW_WINDOW, 1))
    offset_from_end = sliding_window_view(ngrams, window)[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(window - 1, len(ngrams)) - offset_from_end)


def find_hit_chains(hits: np.ndarray, template_length: int) -> Iterator[np.ndarray]:
    """Yield chains of hits that advance in both the text and the template, highest score first.

    A hit is a (text, template) pair of word positions, and `hits` must be sorted by text position.
    Hits within the span of a better chain come from phrases the template repeats, and are skipped.
    """
    text_pos, template_pos = hits.T
    diagonals = text_pos - template_pos
    band = _band_width(template_length)
    scores = np.ones(len(hits))
    parents = np.full(len(hits), -1)
    # Any earlier hit would fall before the start of the template, even at the maximum drift.
    earliest = np.searchsorted(text_pos, diagonals - template_length // 2)
    for hit in np.flatnonzero(earliest < np.arange(len(hits))):
        lookback = slice(earliest[hit], hit)
        drift = np.abs(diagonals[lookback] - diagonals[hit])
        chain_scores = (
            scores[lookback] + 1 - np.where(drift > band, JUMP_COST, drift / (2 * band))
        )
        chain_scores *= (text_pos[lookback] < text_pos[hit]) & (
            template_pos[lookback] < template_pos[hit]
        )
        chain_scores *= drift <= template_length // 2
        if chain_scores[best := chain_scores.argmax()] > 1:
            scores[hit], parents[hit] = chain_scores[best], lookback.start + best

    is_covered = np.zeros(len(hits), bool)
    for hit in np.argsort(-scores, kind="stable"):
        chain = []
        while hit >= 0 and not is_covered[hit]:
            chain.append(hit)
            hit = parents[hit]
        if chain:
            is_covered[chain[-1] : chain[0] + 1] = True
            yield hits[chain[::-1]]


def align_banded(
    template: np.ndarray,
    text: np.ndarray,
    diagonal: int,
    band: int,
    min_matches: float = 0,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Find the best local alignment within `band` of a diagonal (banded Smith-Waterman).

    Returns the score and the matched word positions in the template and in the text.
    Cell `(i, k)` pairs word `i` of the template with word `i + diagonal + k - band` of the text.
    Exits early with score 0 if the band contains fewer than `min_matches` of the template's words.
    """
    cols = np.arange(2 * band + 1)
    positions = np.arange(len(template))[:, None] + cols + (diagonal - band)
    is_match = text.take(positions, mode="clip") == template[:, None]
    is_match &= (positions >= 0) & (positions < len(text))
    if is_match.any(axis=1).sum() < min_matches:
        return 0, cols[:0], cols[:0]
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * cols
    scores = np.zeros((len(template) + 1, len(cols) + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best - gap_penalties) + gap_penalties
        )

    row, col = divmod(int(scores.argmax()), scores.shape[1])
    best_score, matched = int(scores[row, col]), []
    while scores[row, col]:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                matched.append((row, positions[row, col]))
        elif scores[row, col] == scores[row - 1, col + 1] + GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return best_score, *np.array(matched[::-1], np.int64).reshape(-1, 2).T


def _band_width(template_length: int) -> int:
    return min(MAX_BAND_WIDTH, template_length // 3)


def _locate(phrase: str, template_hashes: np.ndarray) -> slice:
    """Return the word slice of the first occurrence of a key phrase in its template."""
    phrase_hashes = _tokenize_words(TextBuffer.of(pa.array([phrase]))).hashes()
    for start in range(len(template_hashes)):
        if len(phrase_hashes) and np.array_equal(
            template_hashes[start : start + len(phrase_hashes)], phrase_hashes
        ):
            return slice(start, start + len(phrase_hashes))
    raise ValueError(f"Expected the key phrase {phrase!r} in its template")


def _tokenize_words(texts: TextBuffer) -> TokenSpans:
    """Split into runs of letters and digits. Unicode symbols, quotes and dashes are separators too."""
    texts = texts.lowered()
    data = texts.data
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return texts.tokens(is_word_byte)


def _hash_ngrams(hashes: np.ndarray) -> np.ndarray:
    ngrams = np.zeros(max(len(hashes) - NGRAM_WORDS + 1, 0), np.uint64)
    for offset in range(NGRAM_WORDS):
        ngrams = mix(ngrams + hashes[offset : offset + len(ngrams)])
    return ngrams


def _drop_overlapping_alignments(alignments: list[Alignment]) -> list[Alignment]:
    selected, covered_positions = [], set()
    for alignment in sorted(
        alignments, key=lambda a: (-a.score, -a.coverage, a.template)
    ):
        span = range(alignment.words[0], alignment.words[-1] + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(alignment)
    return sorted(selected, key=lambda a: a.words[0])
