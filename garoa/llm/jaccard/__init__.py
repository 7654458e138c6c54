"""Exact similarity self-join of documents, using Jaccard similarity over word shingles.

``ordering`` sorts each set by a global order, rarest first. ``prefix_tree`` finds similar pairs
within a group of sets. ``join`` partitions the sets into groups and returns duplicate clusters.
"""
