"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

Work is pruned using the two set relations from Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join" (2017). `index` skips the rest of an index block based on position, and `answers` derives a set's matches from
those of a highly similar set. `shingles` builds the shingle sets, and `join` runs the end-to-end pipeline.
"""
