import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.parcels import squeeze, unsqueeze
from farelake.llm.words import slices, text_of, windows, words_of

WORD = r"[^\x20\x09-\x0D]+"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("abAB é\n\t\x0b漢", max_size=30)), max_size=8))
def test_words_and_windows_agree_with_a_regular_expression(texts):
    words = words_of(text_of(pa.array(texts, pa.string())))
    expected = [re.findall(WORD, t or "") for t in texts]
    assert np.diff(words.first).tolist() == [len(e) for e in expected]
    names = [w for e in expected for w in e]
    assert len(set(words.hashes.tolist())) == len(set(names))
    hashes, _ = windows(words, 3)
    runs = [tuple(e[i : i + 3]) for e in expected for i in range(len(e) - 2)]
    assert len(hashes) == len(runs)
    assert [hashes.tolist().index(h) for h in hashes] == [runs.index(r) for r in runs]


def test_lower_case_folds_ascii_only():
    both = words_of(text_of(pa.array(["ABC É", "abc é"])), lower=True).hashes
    assert both[0] == both[2] and both[1] != both[3]


def test_slices_cover_a_batch_once():
    texts = ["x" * n for n in (0, 5, 50, 1, 0, 7)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    assert [t for piece in slices(batch, size=8) for t in piece.column("text").to_pylist()] == texts


def test_squeezed_arrays_come_back():
    arrays = [np.array([], np.int64), np.array([5, 3, -(2**63), 2**63 - 1]), np.arange(1000)]
    assert all((a == b).all() for a, b in zip(arrays, unsqueeze(squeeze(*arrays), 3)))
