"""Extract the URL aliases that a page declares: canonical links and meta refresh redirects."""

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from skyledger.llm.batches import Batches

_META_REFRESH_REGEX = re.compile(
    r"""\s*[\d.]+\s*[;,\s]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return a `url`, `target` row for each canonical link and meta refresh before a page's body.

    Relative targets are resolved. Tags inside comments and scripts are ignored, as are targets that
    are not valid URLs. Only pages containing "canonical" or "refresh" are parsed.
    """
    candidates_df = pages.filter(
        col("url").isNotNull() & col("html").rlike("(?i)canonical|refresh")
    )
    columns = [make_valid_utf8(name).alias(name) for name in ("url", "html")]
    return candidates_df.select(*columns).mapInArrow(
        _parse_aliases, "url string, target string"
    )


class _BodyReached(Exception):
    """Raised to stop parsing at the `<body>` tag."""


class _HeadParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.base, self.targets = "", []
        # The parser raises AssertionError on some malformed declarations.
        with suppress(_BodyReached, AssertionError):
            self.feed(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "body":
            raise _BodyReached
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if redirect := _META_REFRESH_REGEX.match(attributes.get("content", "")):
                self.targets.append(redirect[1])


def _parse_aliases(batches: Batches) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"url": pa.string(), "target": pa.string()})
    for batch in batches:
        aliases = []
        for url, html in zip(batch["url"].to_pylist(), batch["html"]):
            parser = _HeadParser(html.as_py())
            for target in filter(None, parser.targets):
                with suppress(ValueError):
                    aliases.append(
                        {
                            "url": url,
                            "target": urljoin(urljoin(url, parser.base), target),
                        }
                    )
        yield pa.RecordBatch.from_pylist(aliases, schema)
