"""Column expressions for URL parsing. A null URL, or one without `://`, yields empty strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, from the `?` after the path up to `#`."""
    return _part(url, 3)


def _part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))
