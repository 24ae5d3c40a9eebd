"""Test the memory usage of vocabulary compilation."""

import tracemalloc

from grantloom.llm.automaton import TokenAutomaton


def test_compilation_peak_memory_stays_close_to_table_size():
    pairs = [(left, right) for left in range(64) for right in range(64)]
    vocab = [bytes([byte]) for byte in range(256)] + [bytes(pair) for pair in pairs]
    merges = [(*pair, merged_id) for merged_id, pair in enumerate(pairs, 256)]
    tracemalloc.start()
    try:
        TokenAutomaton(vocab, range(256), merges)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 << 20
