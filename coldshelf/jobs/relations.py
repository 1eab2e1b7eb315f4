"""Referential integrity jobs: find rows that must be archived together or that a purge affects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.jobs import application as app
from coldshelf.operators import graphs, integrity, server
from coldshelf.relational import flag_matching_keys, aggregate_by_keys, union_all


def clean_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared campaigns that purging closed accounts would delete and clones it would orphan."""
    source_db = app.create_live_database(spark, data_dir)
    rule = app.book("closed_accounts").rule("campaigns")
    closed_ids_df = app.get_account_ids(spark, data_dir, "closed")
    other_accounts_df = source_db.read("accounts").filter(
        ~col("status").eqNullSafe("closed")
    )
    shared_df = integrity.find_shared_rows(
        source_db,
        rule,
        closed_ids_df,
        other_accounts_df.select("account_id").toDF(OWNER_COLUMN),
    )
    dangling_df = integrity.find_dangling_rows(
        source_db, rule, closed_ids_df, pointer="cloned_from"
    )
    dfs_by_problem = {"shared": shared_df, "broken_clone": dangling_df}
    return union_all(
        df.withColumn("problem", lit(problem)) for problem, df in dfs_by_problem.items()
    ).select("campaign_id", "problem", col(OWNER_COLUMN).alias("other_account"))


def unreachable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns and logs with no owning account, which backups cannot archive or purge."""
    source_db = app.create_live_database(spark, data_dir)
    ids_df = app.get_account_ids(spark, data_dir)

    def find_orphans(table_name: str) -> DataFrame:
        df = integrity.find_unowned_rows(
            source_db, app.book("closed_accounts").rule(table_name), ids_df
        )
        return df.select(
            lit(table_name).alias("table_name"), df[0].alias("row_key"), "reason"
        )

    orphans_df = find_orphans("campaigns").union(find_orphans("app_logs"))
    return orphans_df.groupBy(orphans_df.columns).agg(count("*").alias("copies"))


def hook_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestor orgs required to restore each closed account."""
    closed_accounts_df = app.table(spark, data_dir, "accounts").filter(
        col("status") == "closed"
    )
    start_nodes_df = closed_accounts_df.select(
        col("account_id").alias("id"), col("org_id").alias("start")
    )
    orgs_df = app.table(spark, data_dir, "orgs").select("org_id", "parent_org_id")
    ancestors_df = graphs.find_ancestors(orgs_df.toDF("node", "parent"), start_nodes_df)
    return start_nodes_df.join(ancestors_df, "start").select(
        "id", col("node").alias("org_id"), "depth"
    )


def dependent_row_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed accounts' campaigns and all their direct and transitive clones."""
    column_mapping = {
        "campaign_id": "node",
        "cloned_from": "parent",
        "account_id": OWNER_COLUMN,
    }
    tree_df = app.table(spark, data_dir, "campaigns").withColumnsRenamed(column_mapping)
    tree_df = flag_matching_keys(
        tree_df,
        app.get_account_ids(spark, data_dir, "closed"),
        [OWNER_COLUMN],
        "is_root",
    )
    return graphs.find_nearest_roots(tree_df).toDF("campaign_id", "root_id", "hops")


def archive_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by shared campaigns, as they must be archived together."""
    accounts_df = app.table(spark, data_dir, "accounts").select("account_id")
    edges_df = (
        app.table(spark, data_dir, "campaigns")
        .select("account_id", "sponsor_id")
        .join(accounts_df.toDF("sponsor_id"), "sponsor_id", "left_semi")
        .join(accounts_df, "account_id", "left_semi")
    )
    components_df = graphs.connected_components(edges_df).toDF("account_id", "group_id")
    group_sizes_df = aggregate_by_keys(
        components_df, ["group_id"], (count("*") + 1).alias("group_size")
    )
    return (
        accounts_df.join(components_df, "account_id", "left")
        .withColumn("group_id", coalesce("group_id", "account_id"))
        .join(group_sizes_df, "group_id", "left")
        .select(
            "account_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
        )
    )


def restore_table_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each schema's tables by dependency so parents are restored first and purged last."""
    return server.table_levels(app.table(spark, data_dir, "db_tables"))
