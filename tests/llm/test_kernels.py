"""The parts that run inside tasks, against plain Python."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.arrays import merge_spans, generate_salts, window_hashes
from fleetlake.llm.automaton import NO_MATCH, build_automaton
from fleetlake.llm.components import local_components
from fleetlake.llm.edit_distance import edit_distance, within_distance
from fleetlake.llm.frames import iter_groups
from fleetlake.llm.string_sort import sort_strings
from fleetlake.llm.words import split_normalised_words, split_words
from tests.llm import brute_force

no_deadline = settings(deadline=None, database=None)


def decode_words(words):
    listed = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    return [listed[first:last] for first, last in pairwise(words.bounds)]


@no_deadline
@given(st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), min_size=1))
def test_words_and_their_hashes_agree_with_splitting(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [brute_force.words_of(text) for text in texts]
    pairs = set(zip(sum(decode_words(words), []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_plain_words_ignore_case_and_punctuation():
    words = split_normalised_words(
        pa.array(["Straße, “ÉTÉ”—it's\xa0ok!", None, "?!", "漢字"])
    )
    decoded = [[word.decode() for word in text] for text in decode_words(words)]
    assert decoded == [["strasse", "été", "it", "s", "ok"], [], [], ["漢", "字"]]


def test_a_window_hashes_alike_wherever_it_lies():
    values = generate_salts(50)
    assert np.array_equal(
        window_hashes(values, 5)[7:20], window_hashes(values[7:24], 5)
    )
    assert len(set(window_hashes(values, 5))) == 46


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_cover_the_same_places_and_do_not_touch(spans):
    starts, lengths = np.array(spans, dtype=int).reshape(-1, 2).T
    firsts, lasts = merge_spans(starts, starts + lengths)
    covered = sorted(
        {start + step for start, length in spans for step in range(length)}
    )
    assert [place for span in zip(firsts, lasts) for place in range(*span)] == covered
    assert all(firsts[1:] > lasts[:-1])


@no_deadline
@given(st.text("ab", max_size=40), st.text("abc", max_size=40), st.integers(1, 5))
def test_an_automaton_finds_where_each_window_first_occurs(reference, text, length):
    windows = (text[max(end - length, 0) : end] for end in range(1, len(text) + 1))
    expected = [
        (
            reference.find(window) + length - 1
            if len(window) == length and window in reference
            else NO_MATCH
        )
        for window in windows
    ]
    assert build_automaton(reference).first_occurrences(text, length) == expected


@no_deadline
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"\xf0", b"longer piece"])), min_size=1)
)
def test_multikey_quicksort_gives_the_order_and_common_prefixes(pieces):
    strings = [b"".join(parts) for parts in pieces]
    order, shared = sort_strings(strings)
    assert [strings[place] for place in order] == sorted(strings)
    for (low, high), length in zip(pairwise(sorted(strings)), shared[1:]):
        assert min(length, len(high)) == len(os.path.commonprefix([low, high]))


@no_deadline
@given(st.text("abé", max_size=90), st.text("abé", max_size=90), st.integers(0, 12))
def test_edit_distance_equals_the_full_table(first, second, limit):
    expected = brute_force.edit_distance(first, second)
    assert edit_distance(first, second) == expected
    assert within_distance(first, second, limit) == (expected <= limit)


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_local_components_equal_union_find(links):
    found = local_components(25, *np.array(links, dtype=int).reshape(-1, 2).T)
    assert dict(enumerate(found)) == brute_force.components(range(25), links)


@no_deadline
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_whole_however_the_batches_are_cut(keys, size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    groups = iter_groups(
        (rows.slice(at, size) for at in range(0, len(keys), size)), "key"
    )
    expected = [[key] * keys.count(key) for key in sorted(set(keys))]
    assert [group["key"].to_pylist() for group in groups] == expected
