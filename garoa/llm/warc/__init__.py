"""Read and write Zstandard-compressed web archives (``.warc.zst``).

A file may start with a skippable frame containing a compression dictionary. Each remaining frame
holds one WARC record. ``records`` and ``frames`` implement the two formats; ``reader`` and
``writer`` are the Spark jobs.
"""
