"""Validate books in bulk and list their execution order.

``files`` has one row per ``book`` and ``path``, with the file's ``content``. Use
`coldshelf.sources.files.read_book_folders` to load it from book folders in storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    length,
    lit,
    min_by,
    posexplode,
    reverse,
    transform,
    when,
)

from coldshelf.functions.documents import make_document_udf
from coldshelf.functions.paths import file_name
from coldshelf.plans import manifest as m
from coldshelf.relational import flag_matching_keys, anti_join, add_running_totals

STAGE_PREFIX = "t_"

# Execution order of a folder's templates, and the templates required by each step type.
RUN_ORDER = (m.SIZE_FILE, m.SELECT_FILE, m.BACKUP_FILE, m.DELETE_FILE)
ROW_TEMPLATES = (m.SIZE_FILE, m.BACKUP_FILE, m.DELETE_FILE)
TABLE_TEMPLATES = (m.SELECT_FILE,)

_STEPS_SCHEMA = "array<struct<name: string, type: string, is_inline: boolean>>"
_MANIFEST_SCHEMA = (
    f"struct<verdict: string, api_version: string, start: string, end: string, hooks: {_STEPS_SCHEMA},"
    f" chapters: array<struct<name: string, db: string, is_inline: boolean, steps: {_STEPS_SCHEMA}>>>"
)


def validate_manifests(files: DataFrame) -> DataFrame:
    """Return each book's ``verdict``, with chapter, step and hook counts for valid books."""
    steps = flatten("chapters.steps")
    return (
        files.select("book")
        .distinct()
        .join(_parse_manifests(files), "book", "left")
        .select(
            "book",
            "manifest_path",
            coalesce("verdict", lit("no_manifest")).alias("verdict"),
            "api_version",
            array_size("chapters").alias("chapter_count"),
            array_size(steps).alias("step_count"),
            array_size("hooks").alias("hook_count"),
        )
    )


def get_backup_order(files: DataFrame) -> DataFrame:
    """For each chapter of a valid book, list its steps and then the hooks, in manifest order."""
    return _explode_steps(get_valid_chapters(files), concat("steps", "hooks")).select(
        "book", "chapter", "position", "chapter_no", "db", "step.name", "step.type"
    )


def get_restore_order(files: DataFrame) -> DataFrame:
    """For each chapter of a valid book, list the hooks in reverse order and then its steps.

    A backup by id restores its table steps last. Rows are loaded through the staging table given
    by ``staging_name``.
    """
    partial_steps, table_steps = (
        F.filter("steps", _has_type(step_type)) for step_type in (m.PARTIAL, m.TABLE)
    )
    steps = when(col("api_version") == m.BY_ID, concat(partial_steps, table_steps))
    step_type = col("step.type")
    return _explode_steps(
        get_valid_chapters(files),
        concat(reverse("hooks"), steps.otherwise(col("steps"))),
    ).select(
        "book",
        "chapter",
        "position",
        "step.name",
        (step_type == m.HOOK).alias("is_hook"),
        when(step_type != m.TABLE, concat(lit(STAGE_PREFIX), "step.name")).alias(
            "staging_name"
        ),
    )


def find_missing_templates(files: DataFrame) -> DataFrame:
    """Return the ``book`` and ``path`` of each missing template that a valid manifest requires.

    Indexes and steps defined inline in the manifest need no templates.
    """
    chapter_folder = concat(lit("chapters/"), "chapter")

    def get_template_paths(step: Column) -> Column:
        parent = when(step["type"] == m.HOOK, "hook").otherwise(chapter_folder)
        is_table = step["type"] == m.TABLE
        names = when(is_table, lit(list(TABLE_TEMPLATES))).otherwise(
            lit(list(ROW_TEMPLATES))
        )
        return transform(names, lambda name: concat_ws("/", parent, step["name"], name))

    index_path = when(
        ~col("is_inline"), concat_ws("/", chapter_folder, lit(m.INDEX_FILE))
    )
    steps = F.filter(concat("steps", "hooks"), lambda step: ~step["is_inline"])
    paths = array_append(flatten(transform(steps, get_template_paths)), index_path)
    required_files = get_valid_chapters(files).select(
        "book", explode(paths).alias("path")
    )
    return required_files.dropna().distinct().join(files, ["book", "path"], "left_anti")


def list_runnable_files(files: DataFrame) -> DataFrame:
    """List the templates and dumps a run processes, with their ``position`` within each folder.

    Excludes hook folders, which run separately, and drafts (files or folders starting with '_').
    """
    path = col("path")
    name = file_name(col("path"))
    runnable_files = files.filter(
        (path.endswith(".sql") | path.endswith(".dump"))
        & ~path.rlike(r"(?:\A|/)(?:_|hook/)")
    )
    priority = array_position(lit(list(RUN_ORDER)), name)
    prioritized_files = runnable_files.select(
        "book",
        "path",
        left(path, length(path) - length(name) - 1).alias("folder"),
        name.alias("file_name"),
        when(priority > 0, priority).otherwise(len(RUN_ORDER) + 1).alias("turn"),
    )
    order_by = [col("turn"), col("file_name"), col("path")]
    return add_running_totals(
        prioritized_files, order_by, within=["book", "folder"]
    ).select("book", "path", "folder", "file_name", col("position").cast("int"))


def find_unknown_tables(files: DataFrame, tables: DataFrame, schema: str) -> DataFrame:
    """Return the steps and hooks that cannot be restored, with the reason in ``problem``.

    The reason is 'no_database' if the chapter's database is missing from ``tables``, the server's
    table listing, or 'no_table' if the database has no table with the step's name in ``schema``.
    """
    known_tables = tables.withColumnsRenamed(
        {"database_name": "db", "table_name": "name"}
    )
    steps = get_backup_order(files).filter(col("type") != m.TABLE)
    unmatched = anti_join(
        steps, known_tables.filter(col("schema_name") == schema), "db", "name"
    )
    problem = when(col("has_database"), "no_table").otherwise("no_database")
    flagged = flag_matching_keys(unmatched, known_tables, ["db"], "has_database")
    return flagged.select(
        "book", "chapter", "position", "db", "name", problem.alias("problem")
    )


def get_valid_chapters(files: DataFrame) -> DataFrame:
    """Return one row per chapter of a valid book, with its steps and the book's hooks and dates."""
    return (
        _parse_manifests(files)
        .select("*", posexplode("chapters").alias("place", "chapter"))
        .select(
            "book",
            "api_version",
            "start",
            "end",
            "hooks",
            (col("place") + 1).alias("chapter_no"),
            col("chapter.name").alias("chapter"),
            "chapter.db",
            "chapter.is_inline",
            "chapter.steps",
        )
    )


def _parse_manifests(files: DataFrame) -> DataFrame:
    """Parse each book's manifest. If there are several, use the one whose path sorts first."""
    summarize_udf = make_document_udf(_summarize_manifest, _MANIFEST_SCHEMA)
    return (
        files.filter(file_name(col("path")) == m.MANIFEST_FILE)
        .groupBy("book")
        .agg(
            F.min("path").alias("manifest_path"),
            min_by("content", "path").alias("content"),
        )
        .withColumn("outline", summarize_udf("content"))
        .select("book", "manifest_path", "outline.*")
    )


def _summarize_manifest(text: str) -> tuple:
    manifest = m.parse_manifest(text)
    status = m.check_manifest(manifest)
    if status != m.OK:
        return status, *[None] * 5
    chapters = [
        (
            name,
            chapter["db"],
            "index" in chapter,
            [_summarize_step(q, q["type"]) for q in chapter["queries"]],
        )
        for name, chapter in manifest["chapters"].items()
    ]
    hooks = [_summarize_step(hook, m.HOOK) for hook in manifest.get("hook") or ()]
    dates = manifest["date"] if isinstance(manifest.get("date"), dict) else {}
    start, end = (
        str(dates[key]) if dates.get(key) else None for key in ("start", "end")
    )
    return status, manifest["apiVersion"], start, end, hooks, chapters


def _summarize_step(entry: dict, step_type: str) -> tuple:
    return entry["name"], step_type, "rows" in entry


def _explode_steps(chapters: DataFrame, steps: Column) -> DataFrame:
    exploded = chapters.select("*", posexplode(steps).alias("place", "step"))
    return exploded.withColumn("position", col("place") + 1)


def _has_type(step_type: str) -> Callable[[Column], Column]:
    return lambda step: step["type"] == step_type
