"""Parse and validate book manifests."""

from __future__ import annotations

from typing import Any

from coldshelf.errors import BookError
from coldshelf.functions.documents import parse_yaml

# File names within a book's folder.
MANIFEST_FILE = "appendix.yaml"
INDEX_FILE = "index.sql"
SIZE_FILE = "size.sql"
SELECT_FILE = "select.sql"
BACKUP_FILE = "backup.sql"
DELETE_FILE = "delete.sql"

# apiVersion values: one combined dump for all ids, or dumps that can be read per id.
COMBINED = "v1"
BY_ID = "v2"

# Step types: a subset of a table's rows, whole tables, and parent rows.
PARTIAL = "partial"
TABLE = "table"
HOOK = "hook/partial"

OK = "ok"
PROBLEMS = {
    "no_manifest": f"there is no {MANIFEST_FILE}",
    "unreadable": "the manifest is not a YAML map",
    "no_version": "the manifest has no apiVersion",
    "unsupported_version": f"apiVersion is neither {COMBINED} nor {BY_ID}",
    "bad_chapters": "every chapter needs a db and queries with a name and type partial or table",
    "bad_hook": "every hook needs a name and type partial",
}


def parse_manifest(text: str) -> Any:
    """Parse a manifest, keeping all names as strings. Return None for malformed YAML."""
    try:
        return parse_yaml(text, typed=False)
    except ValueError:
        return None


def check_manifest(manifest: Any) -> str:
    """Validate a parsed manifest and return the `PROBLEMS` key of the first error, or `OK`."""
    if not isinstance(manifest, dict):
        return "unreadable"
    if "apiVersion" not in manifest:
        return "no_version"
    if manifest["apiVersion"] not in (COMBINED, BY_ID):
        return "unsupported_version"
    chapters = manifest.get("chapters")
    if not (
        isinstance(chapters, dict)
        and chapters
        and all(map(_is_chapter, chapters.values()))
    ):
        return "bad_chapters"
    if manifest.get("hook") is not None and not _is_step_list(
        manifest["hook"], (PARTIAL,)
    ):
        return "bad_hook"
    return OK


def require_valid(manifest: Any) -> None:
    status = check_manifest(manifest)
    if status != OK:
        raise BookError(PROBLEMS[status])


def _is_chapter(chapter: Any) -> bool:
    return (
        isinstance(chapter, dict)
        and isinstance(chapter.get("db"), str)
        and _is_step_list(chapter.get("queries"), (PARTIAL, TABLE))
    )


def _is_step_list(steps: Any, allowed_types: tuple[str, ...]) -> bool:
    return isinstance(steps, list) and all(
        isinstance(step, dict)
        and isinstance(step.get("name"), str)
        and step.get("type") in allowed_types
        for step in steps
    )
