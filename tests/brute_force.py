"""Pure Python reference implementations for logic that cannot be expressed in SQL."""

import io
import zipfile
import zlib
from pathlib import Path

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_archives(data_dir: str, *feeds: str) -> list[dict]:
    return [
        row
        for row in table(data_dir, "downloads")
        if row["kind"] == "archive" and row["feed"] in feeds
    ]


def read_members(archive: dict) -> dict[str, bytes] | None:
    """Return member contents keyed by path, or None if any part of the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"] or b"")) as zip_file:
            return {
                entry.filename: zip_file.read(entry) for entry in zip_file.infolist()
            }
    except (zipfile.BadZipFile, zlib.error):
        return None


def is_skipped(archive: dict) -> bool:
    return archive["feed"] == "current" and not (archive["file_name"] or "").endswith(
        ".zip"
    )


def extract_report_files(archive: dict) -> dict[str, list[str]]:
    """Return the lines of each report file extracted from an archive, keyed by member path."""
    files = {}
    for path, content in (
        {} if is_skipped(archive) else read_members(archive) or {}
    ).items():
        if (
            path.lower().startswith("a")
            and "/" in path
            and path.lower().endswith(".txt")
        ):
            text = (
                content.decode(errors="replace")
                .removesuffix("\n")
                .removeprefix("\N{BOM}")
            )
            files[path] = (
                [line.removesuffix("\r") for line in text.split("\n")]
                if content
                else []
            )
    return files


def member_basename(path: str) -> str:
    return path.rpartition("/")[2]


def groups(edges) -> set[frozenset]:
    """Return the connected components of an edge list."""
    components: list[set] = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes.isdisjoint(edge)] + [
            set(edge).union(*overlapping)
        ]
    return set(map(frozenset, components))
