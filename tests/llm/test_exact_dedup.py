"""Test passage and substring deduplication, and the underlying array routines, against brute-force results."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from seatlake.llm import arrays, bwt, queries, sql, suffix_dedup
from seatlake.llm.repeats import group_equal_keys
from seatlake.llm.substring_dedup import difference_cover, remove_duplicate_passages
from tests.llm import plain
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows

FRAGMENTS = some.sampled_from([b"a", b"b", b"\0", b"\xff", b" ", b"abab", b"a" * 9])
REPETITIVE_BYTES = some.lists(FRAGMENTS, max_size=40).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES, some.integers(1, 30))
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    symbols = np.array([byte + 1 for byte in text] + [0], np.uint16)
    suffix_array = bwt.build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert bwt.compute_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None)
@given(some.lists(REPETITIVE_BYTES, min_size=1, max_size=4), some.integers(8, 16))
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length
):
    anchor_by_window, position_counts = {}, Counter()
    for row, start, end, anchor, is_periodic in zip(
        *suffix_dedup._find_pieces(texts, 16, anchor_length)
    ):
        windows = [texts[row][i : i + 16] for i in range(start, end - 15)]
        position_counts.update((row, i) for i in range(start, end - 15))
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert is_periodic or len(set(windows)) == len(windows)
    assert position_counts == Counter(
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 15)
    )


@settings(deadline=None)
@given(some.lists(REPETITIVE_BYTES, max_size=4))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = arrays.TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_partially_matching_fingerprints_are_grouped_separately():
    keys = np.array([[1, 5], [1, 6], [1, 5], [2, 5]])
    sort_order, group_starts = group_equal_keys(keys)
    assert keys[sort_order][group_starts].tolist() == [[1, 5], [1, 6], [2, 5]]


def test_difference_covers_are_minimal():
    assert [len(difference_cover(period)) for period in (1, 2, 3, 7, 13, 21)] == [
        1,
        2,
        2,
        3,
        4,
        5,
    ]


def test_removes_duplicate_passages_at_any_offset_unless_shorter_than_window(spark):
    texts = [
        f"{' '.join(f'{case}/{size}/{side}/{n}' for n in range(offset))} {generate_text(100 * case + size, size)}\nend{side}"
        for case in range(49)
        for size in (12, 13)
        for side, offset in enumerate(divmod(case, 7))
    ]
    deduped_by_id = {
        row.doc_id: row
        for row in remove_duplicate_passages(
            create_documents_df(spark, texts)
        ).collect()
    }
    assert [deduped_by_id[doc_id].n_removed for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        13,
    ] * 49
    assert (deduped_by_id[6].text, deduped_by_id[7].text) == (
        texts[6],
        "1/13/1/0 \nend1",
    )


def test_passage_dedup_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.earlier_passages(spark, sample_dir),
        sample_dir,
        sql.WORDS_AFTER_PASSAGE_DEDUP,
    )


def test_substring_dedup_matches_brute_force_when_skewed_anchors_are_split(spark):
    common = generate_text(0, 200, "ka lo mi ne ra")
    texts = [
        f"{generate_text(n, 20)}{common[: 190 + n % 25]}{generate_text(n + 500, 20)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(n, 30)}<{n}{common[600:799]}{n}>" for n in range(100, 130)
    ]
    texts += [
        "ab" * 100 + "a",
        "cd" * 101,
        "e" * 200,
        common[300:450],
        common[450:550],
        common[300:550],
    ]
    deduped_df = suffix_dedup.remove_repeated_strings(
        create_documents_df(spark, texts), max_pieces=3
    )
    digests_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"
    )
    assert_rows(digests_df, plain.find_repeated_substrings(dict(enumerate(texts))))


def test_rejects_invalid_length_parameters(spark):
    with pytest.raises(ValueError, match="period"):
        remove_duplicate_passages(spark.range(0), window=5, period=7)
    with pytest.raises(ValueError, match="at least 16"):
        suffix_dedup.remove_repeated_strings(spark.range(0), min_length=8)
