"""Test the memory usage of language model training with synthetic features."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tidyroll.llm import language


def test_training_does_not_copy_features_or_depend_on_row_order(monkeypatch):
    num_rows = 4_000
    num_features = 256
    rng = np.random.default_rng(0)
    offsets = np.arange(num_rows + 1) * num_features
    examples = pa.table(
        {
            "lang": ["en", "fr"] * (num_rows // 2),
            "draw": np.arange(num_rows),
            "view": np.zeros(num_rows, int),
            "slots": pa.ListArray.from_arrays(
                offsets, np.tile(np.arange(num_features, dtype=np.int32), num_rows)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, rng.random(num_rows * num_features, np.float32)
            ),
        }
    )
    expected = language._train(examples, num_features, np.random.default_rng(1))
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    original_tanh = np.tanh

    def tanh_spy(values):
        memory_samples.append(
            pa.total_allocated_bytes()
            - baseline_bytes
            + tracemalloc.get_traced_memory()[0]
        )
        return original_tanh(values)

    monkeypatch.setattr(np, "tanh", tanh_spy)
    tracemalloc.start()
    model = language._train(
        pa.concat_tables([examples[1_001:], examples[:1_001]]),
        num_features,
        np.random.default_rng(1),
    )
    tracemalloc.stop()
    assert max(memory_samples) < examples.nbytes / 2
    assert np.array_equal(model.weights, expected.weights)
