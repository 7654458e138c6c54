"""Document quality filters, run as a cascade that short-circuits on the first rejection.

Rules are profiled on a sample to measure their cost and selectivity, then ordered by rejections per
unit cost (Babu et al., "Adaptive ordering of pipelined stream filters", SIGMOD 2004). The sample
only affects the order: a document is kept if no rule rejects it, regardless of order.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, xxhash64

from garoa.llm.arrays import rows_to_batches, batches_to_rows
from garoa.llm.texts import (
    WHITE_SPACE,
    blocks,
    count_code_points,
    select_id_and_text_bytes,
    to_utf8_bytes,
)

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(bullet.encode() for bullet in "-*•‣▪●")
ELLIPSES = (b"...", "…".encode())
WINDOW_WORDS = 5

_ASCII_NON_LETTERS = bytes(
    b for b in range(128) if not chr(b).isalpha() and b not in WHITE_SPACE
)
_NON_UPPERCASE_BYTES = bytes(b for b in range(256) if not bytes([b]).isupper())


class Document:
    """A document's text with lazily computed quality metrics."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @property
    def n_lines(self) -> int:
        return len(self.lines)

    @cached_property
    def word_chars(self) -> int:
        return count_code_points(self.text.translate(None, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_capitals(self) -> int:
        return len(self.text.translate(None, _NON_UPPERCASE_BYTES))

    @cached_property
    def n_letterless_words(self) -> int:
        """Number of words containing only non-alphabetic ASCII characters."""
        return self.n_words - len(self.text.translate(None, _ASCII_NON_LETTERS).split())

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return self.n_lines - len(set(self.lines))

    @cached_property
    def n_bullet_lines(self) -> int:
        return sum(line.lstrip().startswith(BULLETS) for line in self.lines)

    @cached_property
    def n_ellipsis_lines(self) -> int:
        return sum(line.rstrip().endswith(ELLIPSES) for line in self.lines)

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any occurrence of a repeated word 5-gram."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(WINDOW_WORDS))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts = Counter(ngrams)
        n_covered = covered_end = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + WINDOW_WORDS - max(start, covered_end)
                covered_end = start + WINDOW_WORDS
        return n_covered


class Rule(NamedTuple):
    """A named predicate that returns true if a document should be rejected."""

    name: str
    rejects: Callable[[Document], bool]


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int, tolerated: int = 0
) -> Rule:
    """Create a rule that limits the ratio between two ``Document`` metrics.

    It rejects when ``numerator`` exceeds both ``max_percent`` of ``denominator`` and ``tolerated``.
    """

    def rejects(document: Document) -> bool:
        count = getattr(document, numerator)
        return count > tolerated and 100 * count > max_percent * getattr(
            document, denominator
        )

    return Rule(name, rejects)


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Based on Rae et al., "Scaling language models" (2021), relaxed for any space-delimited language.
RULES = (
    Rule("too_few_words", lambda doc: doc.n_words < MIN_WORDS),
    Rule(
        "odd_word_length",
        lambda doc: not 2 * doc.n_words <= doc.word_chars <= 20 * doc.n_words,
    ),
    make_ratio_rule(
        "repeated_passages", "n_repeat_words", "n_words", MAX_REPEATED_PERCENT
    ),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50, tolerated=2),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10, tolerated=2),
    make_ratio_rule("few_letters", "n_letterless_words", "n_words", 50),
    make_ratio_rule("capitals", "n_capitals", "word_chars", 50),
    make_ratio_rule("bullets", "n_bullet_lines", "n_lines", 90, tolerated=2),
    make_ratio_rule("ellipses", "n_ellipsis_lines", "n_lines", 30, tolerated=2),
)


class RuleProfile(NamedTuple):
    """Sample statistics: nanoseconds per rule and document counts per set of failed rules."""

    cost: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 2000
) -> RuleProfile:
    """Profile each rule independently on a hash-based sample of about ``sample_size`` documents."""
    profile_schema = pa.schema(
        {"rejecting": pa.list_(pa.string()), "nanoseconds": pa.list_(pa.int64())}
    )

    def profile_text(text: bytes) -> tuple[list[str], list[int]]:
        failed_rules, durations_ns = [], []
        for rule in rules:
            start_ns = time.perf_counter_ns()
            if rule.rejects(Document(text)):
                failed_rules.append(rule.name)
            durations_ns.append(time.perf_counter_ns() - start_ns)
        return failed_rules, durations_ns

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (profile_text(text) for _, text in batches_to_rows(blocks(batches))),
            profile_schema,
        )

    sample_modulus = max(1, docs.count() // sample_size)
    duration_sums = [F.sum(col("nanoseconds")[i]) for i in range(len(rules))]
    groups = (
        select_id_and_text_bytes(docs)
        .filter(xxhash64("doc_id", "text") % sample_modulus == 0)
        .mapInArrow(profile_batches, "rejecting array<string>, nanoseconds array<long>")
        .groupBy("rejecting")
        .agg(F.count("*").alias("texts"), array(*duration_sums).alias("nanoseconds"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(g.nanoseconds[i] for g in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(group.rejecting): group.texts for group in groups},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Greedily order rules by rejections per unit cost, highest first.

    Documents already rejected by an earlier rule are not counted. Ties go to the cheaper rule.
    """
    remaining, cascade, outcomes = list(rules), [], dict(profile.outcomes)

    def score_rule(rule: Rule) -> tuple[float, int]:
        cost = max(profile.cost[rule.name], 1)
        return (
            sum(n_docs for names, n_docs in outcomes.items() if rule.name in names)
            / cost,
            -cost,
        )

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        cascade.append(best)
        outcomes = {
            names: n_docs
            for names, n_docs in outcomes.items()
            if best.name not in names
        }
    return cascade


def run_cascade(
    docs: DataFrame, cascade: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Apply rules in the given order, without a shuffle. See ``evaluate_quality`` for the output."""
    fields = {"rejected_by": pa.string(), **dict.fromkeys(measures, pa.int64())}

    def evaluate_text(text: bytes) -> tuple:
        document = Document(text)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(document)), None
        )
        return rejected_by, *(getattr(document, measure) for measure in measures)

    @arrow_udf(
        ", ".join(["rejected_by string", *(f"{measure} long" for measure in measures)])
    )
    def evaluate_text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(text.as_py()) for text in texts], pa.struct(fields)
        )

    # Mark the UDF nondeterministic so a pushed-down filter on its result does not run it twice.
    evaluated = docs.withColumn(
        "kept", evaluate_text_udf.asNondeterministic()(to_utf8_bytes())
    )
    result = col("kept")
    result_columns = {name: result[name] for name in fields}
    return evaluated.withColumns(
        {**result_columns, "kept": result["rejected_by"].isNull()}
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``Document`` metrics named in ``measures`` to ``docs``.

    ``rejected_by`` is the first rule in the cascade to reject the document. If several would, it
    depends on profiled timings; ``kept`` never does. Each row is evaluated independently on its
    full text, so duplicate rows and null ids are preserved. Null or empty text has no words and is
    rejected.
    """
    cascade = order_rules(rules, profile_rules(docs, rules, sample_size))
    return run_cascade(docs, cascade, measures)
