"""The history behind contributor lists, as versions that are valid from one list to another.

Each fetch replaces a repository's whole list. A version says how long a contributor stood in
the successive lists with the same number of contributions. The history grows list by list: a
new list is compared with the repository's open versions only, never with old lists, and
closes those that end and adds those that begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators import sinks
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed

HISTORY_SCHEMA = "repo_id bigint, contributor_id bigint, contributions bigint, valid_from timestamp, valid_to timestamp"


def versions(entries: DataFrame, lists: DataFrame) -> DataFrame:
    """Versions of the contributors in successive lists.

    ``lists`` has each list's ``repo_id`` and ``fetched_at``. ``entries`` adds ``contributor_id``,
    ``contributions`` and ``since``, when the version began; null means with this list. Lists are
    few, so they are numbered first; contributors are then compared with their own last entry.
    """
    in_order = Window.partitionBy("repo_id").orderBy("fetched_at")
    numbered = lists.withColumns({"_n": F.row_number().over(in_order), "_next": F.lead("fetched_at").over(in_order)})
    own = Window.partitionBy("repo_id", "contributor_id").orderBy("_n")
    goes_on = (F.lag("_n").over(own) == F.col("_n") - 1) & F.lag("contributions").over(own).eqNullSafe(F.col("contributions"))
    marked = entries.join(numbered, ["repo_id", "fetched_at"]).withColumn("_new", F.when(goes_on, 0).otherwise(1))
    return marked.withColumn("_version", F.sum("_new").over(own)).groupBy("repo_id", "contributor_id", "_version").agg(
        F.first("contributions").alias("contributions"),
        F.min(F.coalesce("since", "fetched_at")).alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"),
    ).drop("_version")


def extend_history(spark: SparkSession, landed_lists: DataFrame, warehouse: sinks.Warehouse) -> DataFrame:
    """Add lists to the stored history and return it; lists up to a repository's last known one are ignored.

    Rows without an id are left out, but their list counts. An id that a list repeats counts once,
    with its largest contributions.
    """
    path = warehouse.raw("contributor_history")
    rows = landed_lists.select("repo_id", "fetched_at", F.col("id").alias("contributor_id"), "contributions")
    known = sinks.table_exists(spark, path)
    if known:  # every row of a repository carries the time of its last list
        stored = spark.read.parquet(path).drop("_repo_bucket")
        last = stored.groupBy("repo_id").agg(F.max("_last_list").alias("last_list"))
        rows = rows.join(last, "repo_id", "left").where("last_list IS NULL OR fetched_at > last_list").drop("last_list").checkpoint()
    lists = rows.select("repo_id", "fetched_at").distinct()
    entries = rows.where("contributor_id IS NOT NULL").groupBy("repo_id", "fetched_at", "contributor_id").agg(
        F.max("contributions").alias("contributions")
    ).withColumn("since", F.lit(None).cast("timestamp"))
    if known:
        stored = stored.join(lists.select("repo_id").distinct(), "repo_id", "left_semi")
        before = stored.select("repo_id", F.col("_last_list").alias("fetched_at")).distinct()
        lists = lists.unionByName(before)
        entries = entries.unionByName(stored.where("valid_to IS NULL").select(
            "repo_id", F.col("_last_list").alias("fetched_at"), "contributor_id", "contributions", F.col("valid_from").alias("since")
        ))
    found = versions(entries, lists)
    if known:
        found = found.unionByName(stored.where("valid_to IS NOT NULL").drop("_last_list"))
    newest = lists.groupBy("repo_id").agg(F.max("fetched_at").alias("_last_list"))
    sinks.replace_per_repository(found.join(newest, "repo_id"), path)
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.parquet(path).select("repo_id", "contributor_id", "contributions", "valid_from", "valid_to")


def contributor_history(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    """When each contributor entered a repository's list, changed in it, and left it."""
    configure(spark)
    target = warehouse or sinks.Warehouse(new_work_dir(spark, "contributor_history"))
    return extend_history(spark, landed.contributor_lists(spark, landed_dir), target)
