"""Column expressions to parse and normalize URLs and to extract canonical and refresh links."""

from __future__ import annotations

import re
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

from entityforge.llm.html_outline import parse_attributes

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HTTP_URL = r"(?i)\Ahttps?://[^?#]*(?:\?([^#]*))?"
# Query parameters that identify the traffic source and never affect the page content.
_TRACKING_PARAMETER = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|\z)"

# Also match comments and scripts so that any tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<((?:link|meta)\s[^<>]*+)>"
)
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    raw_host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both the host and the path are empty if the URL is null or has no ``://``.
    """
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def normalize_url(url: Column) -> Column:
    """Normalize an HTTP(S) URL to a standard HTTPS form; return null for anything else.

    Strips user info, default ports, the host's trailing dot, tracking parameters and the fragment.
    """
    parameters = F.filter(
        split(regexp_extract(url, _HTTP_URL, 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    base_url = concat(
        lit("https://"),
        regexp_replace(host(url), r"\A.*@|\.?(?::(?:80|443))?\z", ""),
        coalesce(nullif(path(url), lit("")), lit("/")),
    )
    query = nullif(array_join(parameters, "&"), lit(""))
    return when(url.rlike(_HTTP_URL), concat_ws("?", base_url, query))


def extract_alias_tags(html: Column) -> Column:
    """Extract tags that may be canonical links or refresh redirects, without angle brackets."""
    tags = regexp_extract_all(html, lit(_LINK_OR_META), 1)
    return F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))


def _parse_tag_target(base: str, tag: str) -> str | None:
    attributes, raw_target = parse_attributes(tag), ""
    if "canonical" in attributes.get("rel", "").lower().split():
        raw_target = attributes.get("href", "")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        refresh = _REFRESH.match(attributes.get("content", ""))
        raw_target = refresh[1] if refresh else ""
    try:
        return urljoin(base, raw_target.strip()) if raw_target.strip() else None
    except ValueError:
        return None


def resolve_alias_target(url: Column, tag: Column) -> Column:
    """Resolve a tag from ``extract_alias_tags`` to an absolute URL, or null if it has no target."""

    def resolve(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_parse_tag_target, urls.to_pylist(), tags.to_pylist())),
            pa.string(),
        )

    return arrow_udf(resolve, "string")(make_valid_utf8(coalesce(url, lit(""))), tag)
