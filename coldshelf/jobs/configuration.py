"""Jobs for loading, merging, parsing and masking the settings of all sites and books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from coldshelf.functions import values
from coldshelf.jobs import application as app
from coldshelf.operators import settings, settings_files
from coldshelf.operators.layered_values import interpolate_layers
from coldshelf.relational import classify_upsert_actions

# Config layer priorities; lower numbers take precedence.
OVERRIDE, ENVIRONMENT, LOCAL_FILE, DEFAULTS = range(4)


def config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each book's settings file as dotted keys; log unreadable files to a reject table."""
    result = settings_files.load_settings(app.table(spark, data_dir, "book_files"))
    app.create_empty_database(spark).append("unreadable_settings", result.rejected)
    return result.settings


def config_env_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load APP-prefixed variables from each book's .env; log invalid lines to a reject table."""
    result = settings_files.load_env(
        app.table(spark, data_dir, "book_files"), prefix="APP"
    )
    app.create_empty_database(spark).append("bad_env_lines", result.rejected)
    return result.settings


def config_flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each campaign's nested JSON options into dotted keys."""
    campaigns_df = app.table(spark, data_dir, "campaigns")
    return settings_files.flatten_json(campaigns_df, ["campaign_id"], col("options"))


def config_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's effective settings with their source layer."""
    return settings.merge_layers(_read_config_entries(spark, data_dir))


def config_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the local settings, upsert the overrides and return each setting with its action."""
    entries_df = _read_config_entries(spark, data_dir)
    target_db = app.create_empty_database(spark)
    target_db.append("settings", settings.select_layer(entries_df, LOCAL_FILE))
    overrides_df = settings.select_layer(entries_df, OVERRIDE)
    actions_df = classify_upsert_actions(
        target_db.read("settings"), overrides_df, settings.SETTING_KEY_COLUMNS
    )
    target_db.upsert("settings", overrides_df)
    return target_db.read("settings").join(actions_df, settings.SETTING_KEY_COLUMNS)


def config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each site's local settings file and its defaults."""
    entries_df = _read_config_entries(spark, data_dir)
    local_df = settings.select_layer(entries_df, LOCAL_FILE)
    defaults_df = settings.select_layer(entries_df, DEFAULTS)
    return settings.diff_layers(local_df, defaults_df)


def config_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the {name} placeholders in each site's effective settings."""
    return settings.interpolate(_read_config_entries(spark, data_dir))


def config_interpolate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve placeholders via each site's lower layers, so a setting can reference its default."""
    return interpolate_layers(_read_config_entries(spark, data_dir))


def config_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the settings in each layer as inside or outside the ``Postgres`` key prefix."""
    return settings.split_at_prefix(_read_config_entries(spark, data_dir), "Postgres")


def config_key_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's config sections at key depths 1 and 2."""
    return settings.sections(_read_config_entries(spark, data_dir), levels=[1, 2])


def config_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each setting as a boolean, an integer and a float, with null where parsing fails."""
    value = col("value")
    typed_columns = {
        "as_bool": values.as_bool(value),
        "as_int": values.as_int(value),
        "as_float": values.as_float(value),
    }
    return (
        _read_distinct_config_entries(spark, data_dir)
        .withColumns(typed_columns)
        .drop("value")
    )


def config_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode list-valued effective settings, such as alert channels, into one row per item."""
    effective_df = settings.merge_layers(_read_config_entries(spark, data_dir))
    items = posexplode(values.as_list(col("value"))).alias("position", "item")
    return effective_df.select(*settings.SETTING_KEY_COLUMNS, items).withColumn(
        "position", col("position") + 1
    )


def config_base64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64-encode each setting, and decode values that are already valid Base64 to hex."""
    value = col("value")
    base64_columns = {
        "encoded": values.to_base64(value),
        "decoded_hex": F.hex(values.from_base64(value)),
    }
    return (
        _read_distinct_config_entries(spark, data_dir)
        .withColumns(base64_columns)
        .drop("value")
    )


def config_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each setting with secrets masked, along with the masking rule applied."""
    key, value = col("key"), col("value")
    mask_columns = {
        "shown": values.mask_value(key, value),
        "rule": values.mask_rule(key, value),
    }
    return (
        _read_distinct_config_entries(spark, data_dir)
        .withColumns(mask_columns)
        .drop("value")
    )


def bucket_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bucket name in each layer that sets one, before backups are written to it."""
    buckets_df = _read_distinct_config_entries(spark, data_dir).filter(
        col("key") == "Aws.Bucket"
    )
    is_valid = values.is_bucket_name(col("value")).alias("is_valid")
    return buckets_df.select(
        *settings.LAYER_KEY_COLUMNS, col("value").alias("bucket"), is_valid
    )


def _read_config_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return app.table(spark, data_dir, "config_entries")


def _read_distinct_config_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings.deduplicate_entries(_read_config_entries(spark, data_dir))
