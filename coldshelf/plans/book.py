"""The book (archive plan) model: which ids to archive and which table rows belong to each id."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from coldshelf.errors import BookError
from coldshelf.functions.sql_text import text_literal
from coldshelf.functions.values import TRUE_WORDS
from coldshelf.plans.manifest import (
    BY_ID,
    COMBINED,
    HOOK,
    PARTIAL,
    TABLE,
    require_valid,
)
from coldshelf.plans.selection import SELECT_ALL, Selection


@dataclass(frozen=True)
class Link:
    """A join of ``column`` to ``parent_column`` through which rows inherit ``parent`` owners."""

    column: str
    parent: Ownership
    parent_column: str


@dataclass(frozen=True)
class Ownership:
    """A rule that selects the rows of ``table`` owned by an id.

    A row must satisfy the SQL predicate ``where``, and either contain the id in one of the
    ``owners`` columns or join to it through one of the ``links``.
    """

    table: str
    owners: tuple[str, ...] = ()
    links: tuple[Link, ...] = ()
    where: str | None = None

    def __post_init__(self) -> None:
        if not self.owners and not self.links:
            raise BookError(f"the rows of {self.table!r} need owner columns or a link")

    @property
    def deciding_columns(self) -> list[str]:
        """The owner columns and join keys that fully determine a row's owners."""
        return list(
            dict.fromkeys([*self.owners, *(link.column for link in self.links)])
        )

    @property
    def distance(self) -> int:
        """The maximum join depth between this table and the id."""
        return max((link.parent.distance + 1 for link in self.links), default=0)


@dataclass(frozen=True)
class SqlRows:
    """A rule that selects rows with an arbitrary SELECT template using {{ID_LIST}} or '{{ID}}'."""

    sql: str


Rule = Ownership | SqlRows


@dataclass(frozen=True)
class Step:
    """A step or hook whose rows are restored into the table ``name``.

    ``deletes`` selects the rows that cleanup removes; None deletes nothing. In a table step,
    ``rows`` only returns the names of the tables to archive, in ``names_column`` (default: the
    first column). ``members_only`` restricts those names to the database's table family.
    ``size`` is a SQL template whose first result value is reported by an inspection; if omitted,
    the logical size of ``rows`` is reported instead.
    """

    name: str
    type: str
    rows: Rule
    deletes: Rule | None
    names_column: str | None = None
    members_only: bool = False
    size: str | None = None


@dataclass(frozen=True)
class Chapter:
    """A group of steps that share a database and a set of ids.

    ``index`` is a SQL template that returns the id, followed by an optional timestamp and any
    columns that custom options can filter on.
    """

    name: str
    db: str
    index: str
    steps: tuple[Step, ...]


@dataclass(frozen=True)
class Book:
    """An archive plan: chapters, hooks that run after each chapter, and a default date range."""

    version: str
    chapters: tuple[Chapter, ...]
    hooks: tuple[Step, ...] = ()
    dates: Selection = SELECT_ALL

    def __post_init__(self) -> None:
        require_valid(self.to_manifest())

    @property
    def by_id(self) -> bool:
        return self.version == BY_ID

    def steps_and_hooks(self, chapter: Chapter) -> list[Step]:
        """Return the deduplicated steps and hooks that a backup runs for a chapter, in order."""
        return list(dict.fromkeys([*chapter.steps, *self.hooks]))

    def rule(self, step_name: str) -> Rule:
        """Return the row selection rule of the first step or hook with the given name."""
        for chapter in self.chapters:
            for step in self.steps_and_hooks(chapter):
                if step.name == step_name:
                    return step.rows
        raise BookError(f"the book has no step {step_name!r}")

    def only(self, *step_names: str) -> Book:
        """Return a copy of the book with only the named steps and hooks."""

        def filter_steps(steps: tuple[Step, ...]) -> tuple[Step, ...]:
            return tuple(step for step in steps if step.name in step_names)

        chapters = tuple(
            replace(chapter, steps=filter_steps(chapter.steps))
            for chapter in self.chapters
        )
        return replace(self, chapters=chapters, hooks=filter_steps(self.hooks))

    @classmethod
    def from_manifest(cls, manifest: Any) -> Book:
        """Build a book from a manifest that defines each chapter's index and each step's rows."""
        require_valid(manifest)
        try:
            chapters = tuple(
                Chapter(
                    name,
                    entry["db"],
                    entry["index"],
                    tuple(map(_parse_step, entry["queries"])),
                )
                for name, entry in manifest["chapters"].items()
            )
            hooks = tuple(
                _parse_step({**entry, "type": HOOK})
                for entry in manifest.get("hook") or ()
            )
            dates = manifest.get("date") or {}
            defaults = Selection.of(dates.get("start"), dates.get("end"))
        except KeyError as error:
            raise BookError(f"an entry of the manifest lacks {error}") from error
        except (AttributeError, TypeError) as error:
            raise BookError(
                f"an entry of the manifest has the wrong form: {error}"
            ) from error
        return cls(manifest["apiVersion"], chapters, hooks, defaults)

    @classmethod
    def of_whole_tables(cls, tables: Iterable[str], db: str = "default") -> Book:
        """Build a book that archives the given tables in full, using the table names as ids."""
        index_sql = "VALUES " + ", ".join(
            f"({text_literal(table)})" for table in tables
        )
        identity_rule = SqlRows("SELECT '{{ID}}' AS table_name")
        return cls(
            COMBINED,
            (
                Chapter(
                    "tables",
                    db,
                    index_sql,
                    (Step("all", TABLE, identity_rule, identity_rule),),
                ),
            ),
        )

    def to_manifest(self) -> dict[str, Any]:
        """Serialize the book to a manifest. This is the inverse of `from_manifest`."""
        dates = self.dates.as_options()
        return {
            "apiVersion": self.version,
            "chapters": {
                chapter.name: {
                    "db": chapter.db,
                    "index": chapter.index,
                    "queries": [_serialize_step(step) for step in chapter.steps],
                }
                for chapter in self.chapters
            },
            "hook": [{**_serialize_step(hook), "type": PARTIAL} for hook in self.hooks],
            "date": {"start": dates["start"], "end": dates["end"]},
        }


def serialize_rule(rule: Rule) -> dict[str, Any]:
    """Serialize a rule to its manifest representation."""
    if isinstance(rule, SqlRows):
        return {"sql": rule.sql}
    links = [
        {
            "column": link.column,
            "parent": serialize_rule(link.parent),
            "parent_column": link.parent_column,
        }
        for link in rule.links
    ]
    entry = {
        "table": rule.table,
        "owners": list(rule.owners),
        "links": links,
        "where": rule.where,
    }
    return {key: value for key, value in entry.items() if value}


def _parse_rule(entry: Mapping[str, Any]) -> Rule:
    if "sql" in entry:
        return SqlRows(entry["sql"])
    # Reject unknown keys: ignoring a misspelled "where" would make cleanup delete too many rows.
    if unknown_keys := set(entry) - {"table", "owners", "links", "where"}:
        raise BookError(
            f"unknown settings {sorted(unknown_keys)} in the rows of a step"
        )
    owners = entry.get("owners", ())
    links = tuple(
        Link(
            link["column"],
            _parse_rule(link["parent"]),
            link.get("parent_column", link["column"]),
        )
        for link in entry.get("links", ())
    )
    owners = (owners,) if isinstance(owners, str) else tuple(owners)
    return Ownership(entry["table"], owners, links, entry.get("where"))


def _parse_step(entry: Mapping[str, Any]) -> Step:
    deletes = entry.get("deletes", entry["rows"])
    return Step(
        entry["name"],
        entry["type"],
        _parse_rule(entry["rows"]),
        _parse_rule(deletes) if deletes else None,
        entry.get("names_column"),
        str(entry.get("members_only")).lower() in TRUE_WORDS,
        entry.get("size"),
    )


def _serialize_step(step: Step) -> dict[str, Any]:
    entry = {"name": step.name, "type": step.type, "rows": serialize_rule(step.rows)}
    if step.deletes != step.rows:
        entry["deletes"] = step.deletes and serialize_rule(step.deletes)
    if step.names_column:
        entry["names_column"] = step.names_column
    if step.members_only:
        entry["members_only"] = True
    if step.size:
        entry["size"] = step.size
    return entry
