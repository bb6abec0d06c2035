"""Column expressions for URL parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AND_HOST = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)"


def origin(url: Column) -> Column:
    """Return the site's home page URL, ``scheme://host/``, or null if the scheme is missing.

    The scheme is lower-cased. User info, port and the case of the host are preserved.
    """
    scheme = F.regexp_extract(url, _SCHEME_AND_HOST, 1)
    host = F.regexp_extract(url, _SCHEME_AND_HOST, 2)
    return F.when(
        scheme != "", F.concat(F.lower(scheme), F.lit("://"), host, F.lit("/"))
    )
