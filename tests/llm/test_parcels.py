"""Round-trip tests for packing and unpacking integers of mixed bit widths."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from arpent.llm.parcels import pack, unpack

ANY_BIT_WIDTH_INTS = st.integers(0, 64).flatmap(
    lambda bits: st.integers(2**bits // 2, 2**bits - 1)
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    records=st.lists(
        st.tuples(ANY_BIT_WIDTH_INTS, ANY_BIT_WIDTH_INTS, st.integers(2**63, 2**64 - 1))
    )
)
@example(records=[])
@example(records=[(127, 128, 2**64 - 1), (0, 2**14, 2**63)])
def test_pack_unpack_round_trips_any_bit_width(records):
    columns = np.array(records, np.uint64).reshape(-1, 3).T
    assert list(map(tuple, unpack(pack(*columns)).T.tolist())) == records
    assert list(map(tuple, columns.T.tolist())) == records
