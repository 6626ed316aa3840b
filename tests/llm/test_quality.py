"""Test quality metrics against brute-force word n-gram counts."""

import random
from collections import Counter

from creditloom.llm.quality import QualityThresholds, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def find_covered_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(ngram_size)}


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    covered = find_covered_positions(words, 8)
    word_chars = sum(map(len, words))
    longest_repeat = max(
        (n for n in range(8, len(words)) if find_covered_positions(words, n)), default=0
    )
    covered_fraction = sum(len(words[i]) for i in covered) / max(word_chars, 1)
    base_failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": base_failed,
        "kept": not base_failed and covered_fraction <= 0.3 and longest_repeat <= 200,
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
    }
    return metrics, covered


def test_metrics_match_brute_force(spark):
    rng = random.Random(7)
    eight_words = generate_text(rng, 8)
    seven_words = generate_text(rng, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "a " * 8,
        "#a|b\n\n \n#a|b\n \n#a|b\r\n<>",
        eight_words,
        eight_words,
    ]
    texts += [
        f"{part} {generate_text(rng, 40)}\n{part}"
        for part in (eight_words, seven_words)
    ]
    texts += [
        " ".join(rng.choices(["é", "bb", "c\n"], [6, 3, 1], k=n)) for n in range(15, 75)
    ]
    actual = collect_by_id(
        evaluate_quality(with_conflicting_columns(documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        expected, covered = brute_force_metrics(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert [
            i for span in actual[doc_id].repeat_spans for i in range(*span)
        ] == sorted(covered)


def test_longest_repeat_and_covered_fraction_thresholds_apply_independently(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 201)
    long_words = " ".join(letter * 60 for letter in "abcdefgh")
    texts = [
        f"{part} {generate_text(rng, n)} {part}"
        for part, n in ((passage, 200_000), (long_words, 100))
    ]
    docs = documents(spark, texts)
    actual = collect_by_id(evaluate_quality(docs))
    assert [(row.base_failed, row.kept) for row in actual.values()] == [
        (False, False)
    ] * 2
    assert (actual[0].longest_repeat, actual[0].n_repeat_words) == (201, 402)
    lenient_thresholds = QualityThresholds(
        max_covered_fraction=0.9, max_longest_repeat=201
    )
    assert all(row.kept for row in evaluate_quality(docs, lenient_thresholds).collect())


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    actual = evaluate_quality(
        documents(spark, [{"doc_id": None, "text": "a b"}] * 2)
    ).collect()
    assert [(row.doc_id, row.n_words) for row in actual] == [(None, 2)] * 2
    assert evaluate_quality(documents(spark, [])).collect() == []
