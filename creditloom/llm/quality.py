"""Document quality rules based on simple counts and word-level suffix array repeat detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    records,
    merge_spans,
)
from creditloom.llm.suffix_arrays import prefix_doubling_sort
from creditloom.llm.texts import WORD_PATTERN, TextBuffer, map_texts

SYMBOL_PATTERN = "[#*$%&|<>]"

REPETITION_SCHEMA = """n_words bigint, word_chars bigint, n_repeat_words bigint, repeat_chars bigint,
    longest_repeat bigint, repeat_spans array<struct<start: bigint, stop: bigint>>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds. A repeat is a run of at least `repeat_words` words that recurs in a text."""

    repeat_words: int = 8
    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return `doc_id`, full-text quality metrics, and the `base_failed` and `kept` flags per row.

    The metrics count words, code points in words, symbols, duplicate lines that contain a word, and
    words inside repeats (including first occurrences). A text fails the base rules if it is too
    short or too many of its words are in repeats. Otherwise it is kept unless `covered_fraction`
    (the share of word characters in repeats) or `longest_repeat` (in words) exceeds its threshold.
    `repeat_spans` holds the covered word ranges, 0-based with `stop` exclusive.

    Null or empty text has all counts 0 and fails. Each row is evaluated independently, regardless
    of its length or id. Other columns are ignored, and empty input returns no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_df = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        map_texts(
            F.col("text"),
            partial(_compute_repetition_stats, thresholds.repeat_words),
            REPETITION_SCHEMA,
        ).alias("r"),
    ).select("*", "r.*")
    return metrics_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
        f"""n_words < {thresholds.min_words}
            OR 100 * n_repeat_words > {thresholds.max_repeat_word_percent} * n_words AS base_failed""",
        f"""NOT base_failed AND repeat_chars <= {thresholds.max_covered_fraction} * word_chars
            AND longest_repeat <= {thresholds.max_longest_repeat} AS kept""",
        "repeat_chars / greatest(word_chars, 1) AS covered_fraction",
        "longest_repeat",
        "repeat_spans",
    )


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeats not contained in a longer repeat, ordered by start.

    Suffixes that start with a repeat form an LCP (longest common prefix) interval of the suffix
    array. The deepest interval containing a suffix, given by its two neighbours, is a right-maximal
    repeat. It is also left-maximal unless the preceding suffix in the text is in a deeper interval.
    """
    suffix_array, lcp = prefix_doubling_sort(symbols)
    depth = np.empty_like(lcp)
    depth[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth >= min_length) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]


def _compute_repetition_stats(min_length: int, texts: TextBuffer) -> pa.Array:
    words = texts.words()
    word_text_idx = words.owners
    # Give each text a disjoint range of word codes so that one suffix array covers the whole chunk.
    starts, lengths = find_maximal_repeats(
        word_text_idx * len(word_text_idx) + words.codes(), min_length
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, word_text_idx[starts], lengths)
    span_text_idx, starts, stops = merge_spans(
        word_text_idx[starts], starts, starts + lengths
    )
    span_offsets = np.searchsorted(span_text_idx, np.arange(len(texts) + 1))

    continuation_word_idx = np.searchsorted(
        words.stops, np.flatnonzero(texts.data & 0xC0 == 0x80), "right"
    )
    continuation_counts = np.bincount(
        continuation_word_idx, minlength=len(word_text_idx)
    )
    char_offsets = lengths_to_offsets(words.stops - words.starts - continuation_counts)
    base_offsets = words.offsets[span_text_idx]
    return records(
        n_words=words.counts,
        word_chars=np.diff(char_offsets[words.offsets]),
        n_repeat_words=np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        repeat_chars=np.diff(
            lengths_to_offsets(char_offsets[stops] - char_offsets[starts])[span_offsets]
        ),
        longest_repeat=longest_repeat,
        repeat_spans=to_list_array(
            records(start=starts - base_offsets, stop=stops - base_offsets),
            span_offsets,
        ),
    )
