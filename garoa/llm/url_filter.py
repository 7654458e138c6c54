"""Rule-based URL filtering that also covers aliases of the same content.

Redirects and canonical links group URLs into connected components. A URL with no matching rule
inherits its component's verdict, so mirrors and link shorteners cannot bypass a block.
"""

from collections.abc import Iterable
from contextlib import suppress
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    startswith,
    struct,
    when,
    xxhash64,
)

from garoa.llm.storage import materialise
from garoa.llm.texts import to_utf8_bytes
from garoa.llm.urls import extract_host, normalise_url, extract_path
from garoa.operators.components import label_connected_components

ALLOW, BLOCK = "allow", "block"

_ALIAS_PREFILTER_PATTERN = r"(?i)<(link|meta)\s[^<>]*(canonical|refresh)"
_REFRESH_TARGET_PATTERN = r"""(?is)[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)"""


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, with a ``path`` prefix."""

    host: str
    path: str
    verdict: str


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small rule set. Read large sets from files with the same schema."""
    rows = [rule._asdict() for rule in rules]
    if any(row["verdict"] not in (ALLOW, BLOCK) for row in rows):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


class _AliasParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if target_match := regex.match(
                _REFRESH_TARGET_PATTERN, attributes.get("content", "")
            ):
                self.targets.append(target_match[1])


def _parse_aliases(url: bytes, html: bytes) -> list[str]:
    parser, aliases = _AliasParser(), []
    with suppress(AssertionError, ValueError):
        parser.feed(html.decode(errors="replace"))
    for target in parser.targets:
        with suppress(ValueError):
            aliases.append(urljoin(url.decode(errors="replace"), target.strip()))
    return aliases


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` URLs of each canonical link and meta refresh."""

    @arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, htmls: pa.Array) -> pa.Array:
        targets = [
            _parse_aliases(url.as_py(), html.as_py()) for url, html in zip(urls, htmls)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidates = pages.filter(col("html").rlike(_ALIAS_PREFILTER_PATTERN))
    target = explode(extract_targets(to_utf8_bytes("url"), to_utf8_bytes("html")))
    return candidates.select(col("url").alias("source"), target.alias("target"))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` and its ``verdict`` per matched ``url``. Allow rules win ties."""
    (max_labels,) = rules.agg(F.max(size(split("host", r"\.")))).first()
    num_labels = least(size(split("host", r"\.")), lit(max_labels or 1))
    rule_lookup = rules.select(
        col("host").alias("domain"),
        col("path").alias("prefix"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    priority = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    return (
        urls.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("labels", explode(sequence(lit(1), num_labels)))
        .withColumn("domain", expr("substring_index(host, '.', -labels)"))
        .join(rule_lookup, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _url_node_id(url_column: str) -> Column:
    """Hash the normalised URL to a graph node ID. URLs without a host are hashed as is."""
    return xxhash64(coalesce(normalise_url(url_column), col(url_column)))


def _compute_verdicts(
    urls: DataFrame, aliases: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each distinct ``url``'s own ``rule``, inherited ``alias_rule`` and ``verdict``."""
    all_urls = urls.union(aliases.select("source")).union(aliases.select("target"))
    url_variants = all_urls.select(
        explode(array("url", normalise_url("url"))).alias("url")
    )
    nodes = materialise(
        url_variants.dropna().distinct().withColumn("component", _url_node_id("url"))
    )
    edges = aliases.select(
        _url_node_id("source").alias("one"), _url_node_id("target").alias("other")
    )
    nodes_with_rules = nodes.join(_match_longest_rules(nodes, rules), "url", "left")
    members = materialise(
        label_connected_components(nodes_with_rules, "component", edges)
    )

    # "allow" sorts before "block", so min() gives allow rules precedence.
    component_rule = F.min(struct("verdict", "rule")).alias("deciding")
    components = members.dropna(subset="rule").groupBy("component").agg(component_rule)
    return members.join(materialise(components), "component", "left").select(
        "url",
        "rule",
        when(isnull("rule"), col("deciding.rule")).alias("alias_rule"),
        coalesce("verdict", "deciding.verdict", lit(ALLOW)).alias("verdict"),
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``alias_rule`` and ``verdict`` columns to ``pages``.

    The longest rule matching a page's own URL applies. If none matches, the page inherits a rule
    from its aliases, reported in ``alias_rule``, with allow taking precedence over block. The
    default is to allow. Aliases are URLs with the same normalised form, plus any URL, crawled or
    not, connected through the pages' HTML or the ``source`` and ``target`` of ``redirects``.

    All rows are preserved, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path, and is allowed. Null HTML yields no aliases.
    """
    aliases = extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("source", "target"))
    aliases = materialise(
        aliases.filter((extract_host("source") != "") & (extract_host("target") != ""))
    )
    verdicts = materialise(_compute_verdicts(pages.select("url"), aliases, rules))

    # Avoid name collisions in the join by packing the result into a column overwritten below.
    verdict_struct = col("verdict")
    packed_verdicts = verdicts.select(struct("*").alias("verdict"))
    joined = pages.drop("verdict").join(
        packed_verdicts, col("url") == verdict_struct["url"], "left"
    )
    return joined.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "rule": verdict_struct["rule"],
            "alias_rule": verdict_struct["alias_rule"],
            "verdict": coalesce(verdict_struct["verdict"], lit(ALLOW)),
        }
    )
