"""How texts reach the Python code of a task."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.tasks import rebatch_texts

TEXTS = st.none() | st.integers(0, 900).map(lambda length: "x" * length)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXTS, max_size=9), max_size=6), st.integers(1, 3000))
def test_slices_keep_every_text_in_order_and_exceed_their_size_by_one_text_at_most(
    batches, max_bytes
):
    parts = [
        part.to_pylist()
        for part in rebatch_texts(
            (pa.array(batch, pa.string()) for batch in batches), max_bytes
        )
    ]
    assert [text for part in parts for text in part] == [
        text or "" for batch in batches for text in batch
    ]
    assert all(part and len("".join(part[:-1])) < max_bytes for part in parts)
