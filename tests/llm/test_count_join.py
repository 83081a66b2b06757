"""Test the sharded count join against totals computed in a dictionary."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from solvara.llm.count_join import CountJoin, compress_ints, decompress_ints
from solvara.sources.scratch import store
from tests.comparing import get_physical_plan


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_int_compression_round_trips(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.uint64))).tolist() == values
    )


@pytest.mark.parametrize(
    ("max_fan_out", "fan_out"),
    [(4096, 11), (4, 4), (3, 3)],
    ids=["one", "two", "three"],
)
def test_each_sender_receives_its_key_totals_at_any_fan_out_depth(
    spark, max_fan_out, fan_out
):
    rng = np.random.default_rng(0)
    key_pool = np.concatenate(
        [rng.integers(2**64, size=150, dtype=np.uint64), np.arange(50, dtype=np.uint64)]
    )
    keys = {
        sender: rng.choice(key_pool, 8 * sender, replace=False) for sender in range(11)
    }
    counts = {
        sender: (
            rng.integers(3, size=(2, 8 * sender)) * 10**sender if sender % 4 else None
        )
        for sender in keys
    }
    expected = defaultdict(lambda: np.zeros(2, np.int64))
    for sender in (sender for sender in keys if counts[sender] is not None):
        for key, key_counts in zip(keys[sender], counts[sender].T, strict=True):
            expected[key] += key_counts

    join = CountJoin(len(keys), width=2, max_fan_out=max_fan_out)
    messages = [
        join.messages(sender, keys[sender], counts[sender], asks=sender != 5)
        for sender in keys
    ]
    responses_df = join.answers(
        store(spark.createDataFrame(pa.Table.from_batches(messages)))
    )
    responses = responses_df.toArrow()
    assert ("ReusedExchange" in get_physical_plan(responses_df)) == (
        fan_out < len(keys)
    )
    assert join.fan_out == fan_out and 5 not in responses["sender"].to_pylist()
    for sender in keys.keys() - {5}:
        totals, n_nonzero_keys = join.totals(
            keys[sender], responses.filter(pc.field("sender") == sender)
        )
        assert totals.T.tolist() == [expected[key].tolist() for key in keys[sender]]
        assert (
            n_nonzero_keys.tolist()
            == np.count_nonzero(list(expected.values()), axis=0).tolist()
        )
