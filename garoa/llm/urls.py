"""Column expressions for parsing and normalising URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    when,
)

from garoa.functions import ColumnOrName

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w*|fbclid|gclid)="


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group_index), lit(""))


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercased host (from the first ``://`` to ``/``, ``?`` or ``#``), or empty."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: ColumnOrName) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def normalise_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, default ports, the host's trailing dot, tracking parameters and
    the fragment, and replaces an empty path with ``/``.
    """
    host = regexp_replace(extract_host(url), r"(?s)^.*@|\.?(:80|:443)?\z", "")
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = array_join(parameters, "&")
    return when(
        extract_host(url) != "", concat(lit("://"), host, path, lit("?"), query)
    )
