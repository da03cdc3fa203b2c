"""Round trips of the block format."""

import numpy as np
import pytest

from quayside.llm.queries import tokenizer_file
from quayside.llm.token_files import BLOCK, decode_ids, encode_ids, token_file_digest


@pytest.mark.parametrize("top", [1, 200, 50_000, 2 ** 24 + 5, 2 ** 32])
@pytest.mark.parametrize("count", [0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 7])
def test_round_trip(top, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, top, count, dtype=np.uint64).astype(np.uint32)
    ids[::17] = 2 ** 32 - 1  # rare large ids become exceptions
    payload = encode_ids(ids)
    assert (decode_ids(payload) == ids).all() and len(decode_ids(payload)) == count
    for first in (0, count // 3, count):
        assert (decode_ids(payload, first, first + 150) == ids[first:first + 150]).all()


def test_common_small_ids_take_one_byte():
    ids = np.full(100 * BLOCK, 70_000, np.uint32) + np.arange(100 * BLOCK, dtype=np.uint32) % 200
    assert len(encode_ids(ids)) < 1.1 * len(ids)


def test_workers_drop_the_encoder_with_their_next_work(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id bigint, text string")
    assert token_file_digest(docs, tokenizer_file()).count() == 40

    def encoders(batches):
        import gc

        import pyarrow as pa

        from quayside.llm.token_files import CachedEncoder
        for batch in batches:
            held = sum(type(x) is CachedEncoder for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([held] * batch.num_rows, pa.int64())], ["held"])

    assert {r.held for r in spark.range(0, 40, 1, 8).mapInArrow(encoders, "held bigint").collect()} == {0}
