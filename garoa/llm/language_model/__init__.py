"""An n-gram language model stored in sharded, memory-mapped Elias-Fano tries.

``training.train`` fits a model to a corpus and ``scoring.score`` applies it. The model grows with
the corpus and need not fit on one machine: each n-gram lookup is routed to the shard storing it.
"""
