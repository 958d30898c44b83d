from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docforge.llm.shingles import shingle_sets, iter_slices
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, compute_shingle_set

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    max_size=6,
)


def assert_shingles_match_reference(texts, width):
    hashed_sets = shingle_sets(pa.array(["left out", *texts], pa.string())[1:], width)
    reference_sets = [compute_shingle_set(text, width) for text in texts]
    assert hashed_sets.sizes.tolist() == [len(shingles) for shingles in reference_sets]
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashed_sets.row(i)) & set(hashed_sets.row(j))) == len(
            reference_sets[i] & reference_sets[j]
        )


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_set_sizes_and_overlaps_match_reference(texts, width):
    assert_shingles_match_reference(texts, width)


def test_edge_case_and_long_texts_are_hashed_without_truncation():
    assert_shingles_match_reference(
        [text for _, text in EDGE_CASE_DOCUMENTS] + ["x" * 299_999 + "y"], 5
    )


def test_iter_slices_preserves_all_texts_in_order():
    texts = pa.array(["abc", None, "x" * 50, "", "de"] * 3)
    assert pa.concat_arrays(list(iter_slices(texts, 10))) == texts
