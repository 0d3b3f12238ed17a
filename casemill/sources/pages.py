"""Extract archive links from saved web pages."""

from collections.abc import Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from casemill.functions.paths import resolve_url, url_file_name
from casemill.session import register_module_by_value

register_module_by_value(__name__)

# Archive URLs on the agency's site contain both of these substrings.
ARCHIVE_HREF_TERMS = ("UCM", "zip")


class _AnchorParser(HTMLParser):
    """Collects the href and text of ``<a>`` elements. As in a browser, an unclosed anchor ends at the next ``<a>``."""

    def __init__(self):
        super().__init__()
        self.found: list[tuple[str, list[str]]] = []
        self._text: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._text = []
            self.found.append((dict(reversed(attrs)).get("href") or "", self._text))

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag == "a":
            self._text = None

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)

    def parse_marked_section(self, i, report=1):
        # HTML treats "<![" as the start of a comment; the base class would fail on an unknown keyword.
        return self.parse_bogus_comment(i)


def _matching_anchors(
    html: str | None, href_terms: Sequence[str]
) -> list[tuple[str, str]]:
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return [
        (href, "".join(text))
        for href, text in parser.found
        if all(term in href for term in href_terms)
    ]


def extract_page_links(
    pages: DataFrame, href_terms: Sequence[str] = ARCHIVE_HREF_TERMS
) -> DataFrame:
    """Extract links whose href contains all ``href_terms`` from pages with ``download_id``, ``url`` and ``html``.

    Returns ``download_id``, ``link_no`` (1-based, in document order), ``href``, the absolute ``url``, its
    ``file_name``, and the link's ``text``. Does not require a shuffle.
    """

    @arrow_udf("array<struct<href: string, text: string>>")
    def parse_anchors(html: pa.Array) -> pa.Array:
        anchor_type = pa.struct({"href": pa.string(), "text": pa.string()})
        return pa.array(
            [_matching_anchors(page.as_py(), href_terms) for page in html],
            pa.list_(anchor_type),
        )

    links = pages.select(
        "download_id",
        "url",
        posexplode(parse_anchors("html")).alias("position", "anchor"),
    )
    return links.select(
        "download_id",
        (col("position") + 1).alias("link_no"),
        "anchor.href",
        resolve_url("url", "anchor.href").alias("url"),
        "anchor.text",
    ).withColumn("file_name", url_file_name("url"))


def first_link_per_page(links: DataFrame) -> DataFrame:
    """Return the first link of each page from the output of :func:`extract_page_links`."""
    return links.filter(col("link_no") == 1)
