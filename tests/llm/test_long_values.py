"""Personal data and benchmark passages of any length."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from vistara.llm.decontamination import Benchmark
from vistara.llm.pseudonyms import replace_personal

KEY = b"made up for the tests"


@pytest.mark.parametrize("length", [10, 63, 64, 65, 5_000, 1_000_000])
def test_values_of_any_length_are_replaced_and_restored(length):
    # Credentials and addresses made up for the test.
    value = "".join(random.Random(length).choices("abcXYZ0123456789", k=length - 1)) + "7"
    for text in (f"token={value} end", f"write to {value}@mail.example today"):
        replaced, count = replace_personal(text, KEY)
        assert count == 1 and replaced != text and len(replaced) == len(text)
        assert replace_personal(replaced, KEY, undo=True)[0] == text
    changed = replace_personal(f"token={value[:-1]}8 end", KEY)[0]
    assert changed != replace_personal(f"token={value} end", KEY)[0]


def test_time_grows_with_the_length_only():
    # One unbroken word, as an embedded picture would be.
    start = time.monotonic()
    text = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=1_000_000))
    assert replace_personal(f"see {text} here", KEY)[1] == 0
    assert time.monotonic() - start < 20


def test_marks_before_an_address_change_nothing():
    # An address made up for the test.
    plain, marked = (replace_personal(f"{mark}jane.roe7@mail.example", KEY)[0] for mark in ("", "--."))
    assert marked == f"--.{plain}"


def every_stretch(equal: list[bool], min_words: int) -> set[tuple[int, int]]:
    """Stretches with equal ends and four fifths of their words equal, of those with the same or an earlier start the furthest."""
    fits = [
        (a, b)
        for a in range(len(equal))
        for b in range(a, len(equal))
        if equal[a] and equal[b] and b - a + 1 >= min_words and 5 * sum(equal[a : b + 1]) >= 4 * (b - a + 1)
    ]
    return {(a, b) for a, b in fits if not any((c <= a and d >= b) and (c, d) != (a, b) for c, d in fits)}


def test_stretches_equal_a_search_over_all():
    rng = random.Random(8)
    for _ in range(600):
        n = rng.randint(1, 45)
        equal = [rng.random() < rng.choice((0.6, 0.8, 0.9)) for _ in range(n)]
        item = np.arange(n) + 10
        index = Benchmark([], min_words=13, min_match=0.8)
        found = index.extents(np.where(equal, item, 0), item, 0)
        assert {(doc, doc + length - 1) for doc, _, length, _ in found} == every_stretch(equal, min(13, n))
        assert all(matches == sum(equal[doc : doc + length]) for doc, _, length, matches in found)


def test_long_items_take_little_memory():
    words = [f"w{i * i % 99_991}" for i in range(100_000)]
    text = " ".join(words).encode()
    index = Benchmark([(1, text)], min_words=13, min_match=0.8)
    assert index.overlaps(b"before " + text + b" after") == [(1, 1, 0, 100_000, 100_000)]
