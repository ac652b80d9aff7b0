"""Extract the host and path from a URL."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from portillon.llm.corpus import ascii_lower

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if ``://`` is absent."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the path, from the end of the host to ``?`` or ``#``; empty if ``://`` is absent."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
