"""URL canonicalization and sort keys for web archives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.llm.columns import bind_once

# Captures host, port, path and query, skipping scheme, user info and fragment. Matches any string.
URL_PARTS_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def percent_encode_whitespace(url: Column) -> Column:
    """Percent-encode ASCII whitespace, which would otherwise terminate a header line or an index key."""
    for character in " \t\n\v\f\r":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def url_key(url: Column) -> Column:
    """The sort key of a URL, such as ``com,example,blog)/post?a=1&b=2``, under which a site's pages are neighbours.

    The host is reversed and the query sorted. Case, scheme, user, a leading "www", a default port, a trailing slash and
    the fragment make no difference. Null has the key of the empty URL.
    """

    def build_key(normalized_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(normalized_url, URL_PARTS_PATTERN, group)
            for group in range(1, 5)
        )
        sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
        return F.concat(
            F.array_join(
                F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")),
                ",",
            ),
            F.regexp_replace(port, "^:(80|443)?$", ""),
            F.lit(")/"),
            F.regexp_replace(path, "^/|/$", ""),
            F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
        )

    return bind_once(
        F.lower(percent_encode_whitespace(F.coalesce(url, F.lit("")))), build_key
    )
