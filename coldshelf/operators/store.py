"""Audit the backup bucket using only its object listing.

``objects_df`` has ``object_key``, ``size_bytes``, ``modified_at`` and, for duplicate detection,
``etag``. Object keys follow one of two layouts; only the first includes a catalog file::

    <backup>/chapters/<chapter>/<id>/<step>.dump
    <backup>/<chapters or hook>/<chapter>/<step>/<step>.dump
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    percentile_approx,
    regr_intercept,
    regr_slope,
    split,
    struct,
    substring_index,
    when,
)

from coldshelf.functions import paths
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.functions.sizes import pretty_size, total
from coldshelf.functions.times import month_start
from coldshelf.operators.catalog import ENTRY_KEY_COLUMNS
from coldshelf.plans.manifest import BY_ID, COMBINED, MANIFEST_FILE
from coldshelf.relational import flag_matching_keys, semi_join, anti_join, union_all

CATALOG_FILE = "index.db"
DUMP_SUFFIX = ".dump"

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (50, 90, 99)


@dataclass(frozen=True)
class RetentionPlan:
    """Expired entries with their sizes, the retained catalog, and the object keys to delete."""

    expired: DataFrame
    kept_catalog: DataFrame
    keys_to_delete: DataFrame


def summarize_backups(objects_df: DataFrame) -> DataFrame:
    """Return one row per backup with its layout, manifest flag, object counts and total size."""
    return (
        objects_df.filter(_object_key().contains("/"))
        .groupBy(_backup_name())
        .agg(
            when(bool_or(_is_top_level_file(CATALOG_FILE)), BY_ID)
            .otherwise(COMBINED)
            .alias("layout"),
            bool_or(_is_top_level_file(MANIFEST_FILE)).alias("has_manifest"),
            count("*").alias("object_count"),
            count_if(is_dump()).alias("dump_count"),
            F.sum("size_bytes").alias("bytes"),
            pretty_size(F.sum("size_bytes")).alias("size"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def build_inventory(objects_df: DataFrame) -> DataFrame:
    """List dumps and templates with the backup, area, chapter, id and step parsed from each key."""
    segment = r"[^/_][^/]*"
    files_df = objects_df.filter(
        _object_key().rlike(
            rf"\A{segment}/(?:chapters|hook)/{segment}/{segment}/(?!_)[^/]*\.(?:dump|sql)\z"
        )
    ).select("object_key", "size_bytes", _backup_name())
    by_id_backups_df = objects_df.filter(_is_top_level_file(CATALOG_FILE)).select(
        _backup_name()
    )
    key_parts = split(_object_key(), "/")
    is_by_id = col("is_by_id")
    return flag_matching_keys(
        files_df, by_id_backups_df, ["backup_name"], "is_by_id"
    ).select(
        "object_key",
        "backup_name",
        key_parts[1].alias("area"),
        key_parts[2].alias("chapter"),
        when(is_by_id, key_parts[3]).alias("id"),
        when(is_by_id, paths.strip_extension(key_parts[4]))
        .otherwise(key_parts[3])
        .alias("step"),
        substring_index(_object_key(), ".", -1).alias("kind"),
        "size_bytes",
    )


def folder_sizes(objects_df: DataFrame) -> DataFrame:
    """Return each folder's recursive object count and size, plus its direct object count.

    Objects are pre-aggregated by parent folder, so the ancestor explode runs per folder rather
    than per object.
    """
    direct_totals_df = objects_df.groupBy(
        paths.parent_folder(_object_key()).alias("own")
    ).agg(count("*").alias("objects"), F.sum("size_bytes").alias("bytes"))
    return (
        direct_totals_df.withColumn(
            "folder", explode(paths.enclosing_folders(col("own")))
        )
        .groupBy("folder")
        .agg(
            paths.path_depth(col("folder")).alias("depth"),
            F.sum("objects").alias("object_count"),
            total(when(col("own") == col("folder"), col("objects"))).alias(
                "direct_count"
            ),
            F.sum("bytes").alias("bytes"),
        )
    )


def list_entry_dumps(
    entries_df: DataFrame, objects_df: DataFrame, load_order: Sequence[str]
) -> DataFrame:
    """List the dumps directly under each entry's ``prefix``, with their restore order and mode.

    Tables in ``load_order`` are appended at their ``position``. All others are restored afterwards
    as whole tables.
    """
    table_name = col("table_name")
    position = array_position(lit(list(load_order)), col("table_name"))
    dumps_df = _select_dump_files(objects_df).filter(
        (table_name != "") & ~table_name.startswith("_")
    )
    return semi_join(dumps_df, entries_df, "prefix").select(
        "prefix",
        "table_name",
        when(position > 0, position)
        .otherwise(len(load_order) + 1)
        .cast("int")
        .alias("position"),
        when(position > 0, "append").otherwise("whole_table").alias("mode"),
        "size_bytes",
    )


def find_missing_dumps(
    entries_df: DataFrame, objects_df: DataFrame, steps: Sequence[str]
) -> DataFrame:
    """Return each ``prefix`` and ``step`` whose dump is 'missing' or 'empty'."""
    step = explode(lit(list(steps))).alias("step")
    expected_df = entries_df.select("prefix").distinct().select("prefix", step)
    actual_df = _select_dump_files(objects_df).withColumnRenamed("table_name", "step")
    size = col("size_bytes")
    return (
        expected_df.join(
            actual_df.filter(col("step").isin(*steps)), ["prefix", "step"], "left"
        )
        .filter(size.isNull() | (size == 0))
        .select(
            "prefix",
            "step",
            when(size == 0, "empty").otherwise("missing").alias("problem"),
        )
    )


def find_orphan_folders(catalog_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Find id folders in catalogued backups that contain objects no catalog entry references."""
    chapter_objects_df = objects_df.filter(
        _object_key().rlike(r"\A[^/]*/chapters/[^/]*/[^/]*/")
    )
    folders_df = chapter_objects_df.groupBy(
        paths.parent_folder(_object_key()).alias("own")
    ).agg(
        count("*").alias("objects"),
        F.sum("size_bytes").alias("bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    folder_path = col("own")
    folders_df = folders_df.withColumn("backup_name", paths.top_folder(folder_path))
    candidates_df = _with_prefixes(
        semi_join(folders_df, catalog_df, "backup_name"), folder_path, catalog_df
    )
    return (
        flag_matching_keys(candidates_df, catalog_df, ["prefix"], "is_covered")
        .groupBy("own", "objects", "bytes", "modified_at")
        .agg(bool_or("is_covered").alias("is_covered"))
        .filter(~col("is_covered"))
        .groupBy(substring_index(folder_path, "/", 4).alias("folder"))
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum("bytes").alias("bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def plan_retention(
    catalog_df: DataFrame, objects_df: DataFrame, keep: int
) -> RetentionPlan:
    """Plan the expiry of all but the latest ``keep`` backups for each chapter and id.

    Objects still referenced by a retained entry are not listed for deletion.
    """
    recency_window = Window.partitionBy("chapters", "id").orderBy(desc("backup_name"))
    newer_backups = (dense_rank().over(recency_window) - 1).cast("long")
    ranked_df = (
        catalog_df.select(*ENTRY_KEY_COLUMNS, "prefix")
        .distinct()
        .withColumn("newer_backups", newer_backups)
    )
    is_expired = col("newer_backups") >= keep
    expired_df = ranked_df.filter(is_expired)
    entry_objects_df = _with_prefixes(objects_df, _object_key(), catalog_df).join(
        ranked_df, "prefix"
    )
    expired_objects_df = entry_objects_df.filter(is_expired).select(
        *ENTRY_KEY_COLUMNS, "newer_backups", "object_key", "size_bytes"
    )
    return RetentionPlan(
        expired=union_all([expired_df, expired_objects_df.distinct()])
        .groupBy("chapters", "id", "backup_name", "newer_backups")
        .agg(
            count("object_key").alias("object_count"),
            total("size_bytes").alias("bytes"),
        ),
        kept_catalog=anti_join(catalog_df, expired_df, *ENTRY_KEY_COLUMNS),
        keys_to_delete=entry_objects_df.groupBy("object_key")
        .agg(bool_and(is_expired).alias("is_unused"))
        .filter("is_unused")
        .select("object_key"),
    )


def find_duplicate_dumps(objects_df: DataFrame) -> DataFrame:
    """Group duplicate dumps by ETag and size, and report the oldest copy and the wasted bytes."""
    size = col("size_bytes")
    copies = col("copies")
    return (
        objects_df.filter(is_dump() & col("etag").isNotNull() & (size > 0))
        .groupBy("etag", "size_bytes")
        .agg(
            count("*").alias("copies"),
            count_distinct(paths.top_folder(_object_key())).alias("backup_count"),
            F.min(struct("modified_at", "object_key"))["object_key"].alias("keep_key"),
        )
        .filter(copies > 1)
        .withColumn("wasted_bytes", size * (copies - 1))
    )


def size_quantiles(objects_df: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute the count, maximum and approximate `PERCENTILES` of dump sizes by month and step.

    Steps not listed in ``steps`` are grouped as 'other'.
    """
    file_stem = paths.strip_extension(paths.file_name(_object_key()))
    step = when(file_stem.isin(*steps), file_stem).otherwise("other")
    quantiles = percentile_approx(
        "size_bytes", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        objects_df.filter(is_dump())
        .groupBy(month_start(col("modified_at")).alias("month"), step.alias("step"))
        .agg(
            count("*").alias("dump_count"),
            F.max("size_bytes").alias("max_bytes"),
            *(quantiles[i].alias(f"p{p}_bytes") for i, p in enumerate(PERCENTILES)),
        )
    )


def get_dump_sizes(
    dumps_df: DataFrame, objects_df: DataFrame, chapter: str, step: str
) -> DataFrame:
    """Return ``backup_name``, ``id``, ``row_count`` and ``size_bytes`` for each non-empty dump."""
    dump_key = concat(
        "backup_name", lit(f"/chapters/{chapter}/"), "id", lit(f"/{step}{DUMP_SUFFIX}")
    )
    files_df = objects_df.filter(
        _object_key().endswith(f"/{step}{DUMP_SUFFIX}") & (col("size_bytes") > 0)
    )
    return (
        dumps_df.groupBy("backup_name", col(OWNER_COLUMN).alias("id"))
        .agg(count("*").alias("row_count"))
        .join(files_df, dump_key == _object_key())
        .select("backup_name", "id", "row_count", "size_bytes")
    )


def flag_undersized_dumps(
    training_df: DataFrame, scoring_df: DataFrame, min_ratio: float = 0.25
) -> DataFrame:
    """Flag dumps smaller than ``min_ratio`` times the size predicted from their row count.

    Both inputs have the schema of `get_dump_sizes`. The model is a least-squares regression of log
    size on log row count, fitted on ``training_df``. It requires at least two distinct row counts;
    otherwise ``predicted_bytes`` and ``is_suspect`` are null.
    """
    log_size = log("size_bytes")
    log_rows = log("row_count")
    coefficients = array(
        regr_intercept(log_size, log_rows), regr_slope(log_size, log_rows)
    )
    model = training_df.agg(
        when(F.min("row_count") < F.max("row_count"), coefficients)
    ).scalar()
    return (
        scoring_df.withColumn("model", model)
        .withColumn(
            "predicted_bytes", exp(col("model")[0] + col("model")[1] * log_rows)
        )
        .withColumn(
            "is_suspect", col("size_bytes") < min_ratio * col("predicted_bytes")
        )
        .drop("model")
    )


def is_dump() -> Column:
    return _object_key().endswith(DUMP_SUFFIX)


def _object_key() -> Column:
    return col("object_key")


def _backup_name() -> Column:
    return paths.top_folder(_object_key()).alias("backup_name")


def _is_top_level_file(file_name: str) -> Column:
    return _object_key().endswith(f"/{file_name}") & (
        paths.path_depth(_object_key()) == 1
    )


def _select_dump_files(objects_df: DataFrame) -> DataFrame:
    file_name = paths.file_name(_object_key())
    return objects_df.filter(is_dump() & _object_key().contains("/")).select(
        left(_object_key(), length(_object_key()) - length(file_name) - 1).alias(
            "prefix"
        ),
        left(file_name, length(file_name) - len(DUMP_SUFFIX)).alias("table_name"),
        "size_bytes",
    )


def _with_prefixes(df: DataFrame, path: Column, catalog_df: DataFrame) -> DataFrame:
    """Add a ``prefix`` join key so that paths can be matched to catalog prefixes by equi-join.

    Each row is exploded into one row per distinct prefix depth in the catalog (usually just one).
    The prefix is null when the path is too shallow.
    """
    depths = catalog_df.agg(collect_set(paths.path_depth(col("prefix")) + 1)).scalar()
    prefix = call_function("substring_index", path, lit("/"), col("depth"))
    return (
        df.withColumn("depths", depths)
        .withColumn("depth", explode("depths"))
        .withColumn("prefix", when(col("depth") <= paths.path_depth(path), prefix))
        .drop("depths", "depth")
    )
