"""Tests for link extraction, the download manifest and the product list refresh. All saved pages are synthetic."""

import html
import re
from urllib.parse import urljoin, urlsplit

from casemill.plans.acquisition.links import extract_links, plan_downloads
from casemill.plans.lookups.refresh import (
    missing_members,
    product_release_links,
    refresh_products,
)
from casemill.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import make_download, make_zip

SITE = "https://site.example"
REQUIRED = ("products.txt", "patent.txt", "exclusivity.txt")

EDGE_CASE_PAGE = """
<!-- <a href="UCM0.zip">ASCII</a> --><script>show('<a href="UCM0.zip">ASCII</a>')</script><![odd]>
<A title="a > b, ASCII" HREF='../files/UCM1.zip?a=1&amp;b=c/d#top' href="UCM0.zip">XML</A> ASCII
<a href=UCM&#50;.zip><b>AS</b><i>CI</i>&#73;</a>
<a href="ucm0.zip">ASCII</a><a href="UCM0.ZIP">ASCII</a><a data-href="UCM0.zip">ASCII</a><a href>ASCII</a>
<area href="UCM0.zip"><a href="//mirror.example/UCM%203.zip">unclosed <a href="/zip/UCM/"/>ASCII to the end
"""


def test_links_are_parsed_as_html(spark, data_with):
    data_dir = data_with(
        downloads=[
            make_download(1, "legacy", html=EDGE_CASE_PAGE),
            make_download(2, "current", html=None),
        ]
    )
    assert_rows(
        extract_links(spark, data_dir),
        [
            (
                1,
                1,
                "../files/UCM1.zip?a=1&b=c/d#top",
                f"{SITE}/files/UCM1.zip?a=1&b=c/d#top",
                "UCM1.zip",
                False,
            ),
            (1, 2, "UCM2.zip", f"{SITE}/data/UCM2.zip", "UCM2.zip", True),
            (
                1,
                3,
                "//mirror.example/UCM%203.zip",
                "https://mirror.example/UCM%203.zip",
                "UCM%203.zip",
                False,
            ),
            (1, 4, "/zip/UCM/", f"{SITE}/zip/UCM/", "", True),
        ],
    )


def extract_links_with_regex(data_dir: str, *feeds: str) -> list[tuple]:
    link_rows = []
    for page in (
        row
        for row in brute_force.table(data_dir, "downloads")
        if row["feed"] in feeds and row["html"]
    ):
        visible_html = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page["html"])
        anchors = re.findall(
            r"""(?is)<a\s[^>]*?href=["'](.*?)["'][^>]*>(.*?)</a>""", visible_html
        )
        links = [
            (html.unescape(href), text)
            for href, text in anchors
            if "UCM" in href and "zip" in href
        ]
        for position, (href, text) in enumerate(links, 1):
            url = urljoin(page["url"], href)
            name = brute_force.member_basename(urlsplit(url).path)
            is_ascii = "ASCII" in re.sub("<[^>]*>", "", text)
            link_rows.append((page["download_id"], position, href, url, name, is_ascii))
    return link_rows


def test_links_and_manifest_match_reference_on_sample_pages(spark, sample_dir):
    assert_rows(
        extract_links(spark, sample_dir),
        extract_links_with_regex(sample_dir, "current", "products"),
    )

    downloaded = {
        archive["file_name"]
        for archive in brute_force.read_archives(sample_dir, "current")
    }
    pending = {}
    for page_id, _, _, url, name, is_ascii in extract_links_with_regex(
        sample_dir, "current"
    ):
        if is_ascii and name not in downloaded:
            pending.setdefault(name, []).append((url, page_id))
    manifest = [
        (name, min(links)[0], len({page_id for _, page_id in links}))
        for name, links in pending.items()
    ]
    assert_rows(plan_downloads(spark, sample_dir), manifest)


def test_validates_and_refreshes_sample_product_archives(spark, sample_dir):
    archives = brute_force.read_archives(sample_dir, "products")
    members = {
        archive["download_id"]: brute_force.read_members(archive) or {}
        for archive in archives
    }
    missing = [
        (download_id, name)
        for download_id, files in members.items()
        for name in REQUIRED
        if name not in files
    ]
    assert_rows(
        missing_members(spark, sample_dir).select("download_id", "member"), missing
    )

    release_urls = {
        link[3]
        for link in extract_links_with_regex(sample_dir, "products")
        if link[1] == 1
    }
    verified = [
        a
        for a in archives
        if a["url"] in release_urls and a["download_id"] not in dict(missing)
    ]
    _, latest_id = max(
        (archive["fetched_at"], archive["download_id"]) for archive in verified
    )
    lines = [
        line.removesuffix("\r").split("~")
        for line in members[latest_id]["products.txt"].decode().split("\n")[1:]
    ]
    products = [
        (latest_id, *(field or None for field in fields))
        for fields in lines
        if len(fields) == 14
    ]
    assert_rows(
        refresh_products(spark, sample_dir).drop("drug_form", "route"), products
    )


def test_manifest_lists_pending_downloads(spark, data_with, out_dir):
    links = "".join(
        f'<a href="/files/UCM{number}.zip">ASCII</a>' for number in (3, 4, 5, 5)
    )
    downloads = [
        make_download(1, "current", html=links + '<a href="UCM6.zip">XML</a>'),
        make_download(2, "current", html='<a href="UCM5.zip#a">ASCII</a>'),
        make_download(3, "current", zip_bytes=None),
        make_download(4, "current", zip_bytes=make_zip(), file_name="ucm4.zip"),
        make_download(5, "legacy", zip_bytes=make_zip()),
        make_download(7, "products", html='<a href="UCM7.zip">ASCII</a>'),
    ]
    expected = [
        ("UCM4.zip", f"{SITE}/files/UCM4.zip", 1),
        ("UCM5.zip", f"{SITE}/data/UCM5.zip#a", 2),
    ]
    assert_rows(
        plan_downloads(spark, data_with(downloads=downloads), out_dir), expected
    )
    assert_rows(Warehouse(spark, out_dir)["download_manifest"], expected)


def make_product_archive(
    edition: int, product_file: str = "products.txt", **fields
) -> dict:
    products = (
        f"header\r\nEDITION {edition}~A;B;C" + "~x" * 12 + "\r\r\n\r\nshort~line\n"
    )
    members = [(product_file, products), ("patent.txt", ""), ("exclusivity.txt", "")]
    return make_download(
        edition, "products", **{"zip_bytes": make_zip(*members), **fields}
    )


def make_product_page(edition: int) -> dict:
    links = (
        f'<a href="../files/UCM{edition}.zip">new</a><a href="/files/UCM5.zip">old</a>'
    )
    return make_download(100 + edition, "products", html=links)


REJECTED_DOWNLOADS = [
    make_product_archive(3, "data/products.txt"),
    make_product_archive(4, zip_bytes=b"not a zip"),
    make_product_archive(5),
    make_product_page(3),
    make_product_page(4),
]


def test_refresh_loads_latest_verified_edition_or_keeps_existing_table(
    spark, data_with, out_dir
):
    expected = [(2, "EDITION 2", "A;B;C", *"x" * 11, "x\r", "A;B", "B;C")]
    downloads = [
        make_product_archive(1),
        make_product_archive(2),
        make_product_page(1),
        make_product_page(2),
        *REJECTED_DOWNLOADS,
    ]
    assert_rows(
        refresh_products(spark, data_with(downloads=downloads), out_dir), expected
    )
    warehouse = Warehouse(spark, out_dir)
    assert_rows(
        warehouse["product_archives"].select("download_id", "status"),
        enumerate(
            ["verified", "verified", "incomplete", "unreadable", "not_offered"], 1
        ),
    )
    assert_rows(
        warehouse["rejected_product_lines"], [("products.txt", 4, 2, "short~line")]
    )

    empty_df = refresh_products(spark, data_with(downloads=REJECTED_DOWNLOADS), out_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == warehouse["nda"].dtypes
    assert_rows(warehouse["nda"], expected)


def test_missing_members(spark, data_with):
    unreadable = [(4, "UCM4.zip", name, False) for name in REQUIRED]
    expected = [(3, "UCM3.zip", "products.txt", True), *unreadable]
    assert_rows(
        missing_members(spark, data_with(downloads=REJECTED_DOWNLOADS)), expected
    )


def test_release_links_include_editions_pending_download(spark, data_with):
    downloads = [
        make_product_archive(1),
        make_product_page(1),
        make_product_page(2),
        make_product_page(2) | {"download_id": 200},
    ]
    expected = [(f"{SITE}/files/UCM1.zip", 1, 1), (f"{SITE}/files/UCM2.zip", 2, 0)]
    assert_rows(product_release_links(spark, data_with(downloads=downloads)), expected)
