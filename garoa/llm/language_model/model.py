"""Storage layout of a trained model: metadata, a vocabulary table and trie files."""

from typing import NamedTuple, Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from garoa.sources.location import Location

# Additive smoothing constant, applied to every word and to one extra out-of-vocabulary entry.
PSEUDO_COUNT = 0.1


class Model(NamedTuple):
    """A model's storage location and the metadata needed for scoring.

    ``tokens`` and ``words`` are the total and distinct training token counts. The codebook contains
    the words that occur at least ``codebook_floor`` times.
    """

    folder: str
    order: int
    tokens: int
    words: int
    codebook_floor: int
    tries: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            folder, *(Location(spark, folder) / "model.json").read_json().values()
        )

    def publish(self, spark: SparkSession) -> None:
        """Write the metadata file, marking the model as complete."""
        metadata = {
            name: value for name, value in self._asdict().items() if name != "folder"
        }
        (Location(spark, self.folder) / "model.json").publish_json(metadata)

    @property
    def smoothed_tokens(self) -> float:
        """The denominator of every unigram probability."""
        return self.tokens + PSEUDO_COUNT * (self.words + 1)

    @property
    def vocabulary_folder(self) -> str:
        return f"{self.folder}/vocabulary"

    def trie_prefix(self, spark: SparkSession) -> str:
        """Return the URI prefix of the trie files. Append a trie ID to get its full URI."""
        return (Location(spark, self.folder) / "tries" / "trie-").uri


def codebook_floor(word_counts: DataFrame, max_size: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``max_size`` words."""
    histogram = (
        word_counts.groupBy(length(F.bin("count")).alias("bits")).count().collect()
    )
    total_words = 0
    for bit_length, n_words in sorted(histogram, reverse=True):
        total_words += n_words
        if total_words > max_size:
            return 1 << bit_length
    return 1


def broadcast_codebook(vocabulary: DataFrame, min_count: int) -> Broadcast:
    """Broadcast the frequent words as an Arrow table sorted by descending count.

    Compute ``min_count`` with ``codebook_floor`` to bound the table size.
    """
    frequent = vocabulary.filter(col("count") >= min_count).toArrow()
    ranked = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    return vocabulary.sparkSession.sparkContext.broadcast(ranked.combine_chunks())
