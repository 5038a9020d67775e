"""URL parsing and normalization, and extraction of the alias URLs that a page declares."""

import re
from html.parser import HTMLParser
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
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# URL components that do not affect which page is served.
HOST_STRIP_PATTERN = r"^.*@|\.?(:80|:443)?$"
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)=|^$"
# Also match comments, scripts and styles, so that any tags inside them are skipped.
HEAD_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)|((?:link|meta|base)\s[^<>]*+>))"
ALIAS_HINT_PATTERN = r"(?i)canonical|refresh|^base"
REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalize a URL by removing its scheme, user info, default port, tracking parameters and fragment.

    Returns null if the URL has no host.
    """
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    host_and_path = concat(
        regexp_replace(host(url), HOST_STRIP_PATTERN, ""),
        regexp_replace(path(url), "^$", "/"),
    )
    return when(
        host(url) != "",
        concat_ws("?", host_and_path, nullif(array_join(query_params, "&"), lit(""))),
    )


class _AliasTagParser(HTMLParser):
    def __init__(self, tags: list[str]):
        super().__init__()
        self.first: dict[str, str] = {}
        self.feed("".join(f"<{tag}" for tag in tags))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if target_match := REFRESH_TARGET_PATTERN.match(
                attributes.get("content", "")
            ):
                self.first.setdefault(tag, target_match[1].strip())
        elif tag == "base" or (
            tag == "link" and "canonical" in attributes.get("rel", "").lower().split()
        ):
            if attributes.get("href"):
                self.first.setdefault(tag, attributes["href"])


def _resolve_url(base_url: str, target: str) -> str:
    try:
        return urljoin(base_url, target)
    except ValueError:
        return target


def _parse_alias_targets(url: str | None, tags: list[str] | None) -> list[str]:
    if not (url and tags):
        return []
    targets_by_tag = _AliasTagParser(tags).first
    base_url = _resolve_url(url, targets_by_tag.pop("base", ""))
    return [_resolve_url(base_url, target) for target in targets_by_tag.values()]


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of the page's first canonical link and first meta refresh redirect.

    The HTML stays in the JVM; only the few candidate tags are parsed in Python.
    """

    @arrow_udf("array<string>")
    def resolve_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_alias_targets, urls.to_pylist(), tags.to_pylist()),
            pa.list_(pa.string()),
        )

    head_tags = regexp_extract_all(html, lit(HEAD_TAG_PATTERN))
    return resolve_targets(
        url, F.filter(head_tags, lambda tag: tag.rlike(ALIAS_HINT_PATTERN))
    )
