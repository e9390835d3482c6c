import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from tillhouse.llm.batches import slices, align_batches_to_groups
from tillhouse.llm.hashing import PrefixHashes, permute
from tillhouse.llm.repeat_runs import Matcher


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 30)))
def test_aligned_batches_preserve_rows_and_keep_groups_intact(keys, split_points):
    batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    bounds = [0, *sorted(split_points), len(keys) + 30]
    batches = [batch[start:stop] for start, stop in zip(bounds, bounds[1:])]
    aligned = [
        chunk["key"].to_pylist() for chunk in align_batches_to_groups(batches, ["key"])
    ]
    assert sum(aligned, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in aligned) == len(set(keys))


def test_slices_exceed_size_limit_by_at_most_one_row():
    texts = ["aaaa", None, "bb", "c" * 50, "", "d", "eeeee"]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in slices([batch], "text", 5)]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 5 for chunk in chunks)


def test_equal_substrings_have_equal_hashes_at_any_offset():
    hashes = PrefixHashes(np.frombuffer(b"abcxabcy", np.uint8))
    assert hashes.of_all(3)[0] == hashes.of(np.array([4]), 3)[0] != hashes.of_all(3)[1]


@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_permute_returns_each_index_exactly_once(size, key):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(Matcher), check=True
    )
