"""Commit analytics over the landed commit records.

Commits land repeatedly: the same sha is re-read in later runs and sometimes
copied within a run. Copies within a run are identical, while landings in
different runs may differ, for example once linked to an account and once not.
Most reports therefore start from :func:`distinct_commits`. It keeps the
columns a report needs from each sha's first landing (smallest run, then
landing time) through a partial-then-final ``min_by`` aggregate, so each map
task removes its local copies before the shuffle.

Hot keys are everywhere: one repository holds a tenth of the commits and one
bot a twentieth. Every grouping here either aggregates partially before the
shuffle (counts, distinct counts, sketches), or partitions on a key finer than
the hot one, such as (repository, author, day) for sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.calendar import SECONDS_PER_WEEK, epoch_day_label, month_start, weekday_index, week_start_label, year_month_label
from repopulse.functions.people import author_key, conventional_type, is_bot_commit, nfc, normalized_email
from repopulse.operators.graph import connected_components
from repopulse.plans.loads import latest_fetch
from repopulse.session import configure
from repopulse.sources import landed


def distinct_commits(commits: DataFrame, *cols: Column) -> DataFrame:
    """One row per sha with the given columns, taken from the sha's first landing."""
    projected = commits.select(F.col("sha"), F.struct(*cols).alias("_v"), F.struct("load_id", "fetched_at").alias("_at"))
    return projected.groupBy("sha").agg(F.min_by("_v", "_at").alias("_v")).select("sha", "_v.*")


def _commits(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    return landed.commits(spark, landed_dir)


def author_id() -> Column:
    return F.col("author.id").alias("author_id")


def author_type() -> Column:
    return F.col("author.type").alias("author_type")


def author_name() -> Column:
    return F.col("commit.author.name").alias("author_name")


def author_email() -> Column:
    return F.col("commit.author.email").alias("author_email")


def author_date() -> Column:
    return F.col("commit.author.date").alias("author_date")


def committer_date() -> Column:
    return F.col("commit.committer.date").alias("committer_date")


# ---------------------------------------------------------------- de-duplication


def dedupe_commits_by_sha(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per sha, values from its first landing, with when it first landed and how often."""
    c = _commits(spark, landed_dir)
    first = F.struct("repo_id", F.col("author.id").alias("author_id"), author_date(), committer_date())
    return c.groupBy("sha").agg(
        F.min_by(first, F.struct("load_id", "fetched_at")).alias("_v"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("landings"),
    ).select("sha", "_v.*", "first_fetched_at", "landings")


# ---------------------------------------------------------------- activity series


def weekly_active_contributors(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository and Sunday week of the committer date: commits and distinct active authors."""
    d = distinct_commits(_commits(spark, landed_dir), F.col("repo_id"), author_id(), author_email(), committer_date())
    return d.groupBy("repo_id", week_start_label("committer_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.countDistinct(author_key("author_id", "author_email")).alias("active_authors"),
    )


def commits_per_author_monthly(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository, author and committer month: distinct commits."""
    d = distinct_commits(_commits(spark, landed_dir), F.col("repo_id"), author_id(), author_email(), committer_date())
    keyed = d.select(
        "repo_id", author_key("author_id", "author_email").alias("author_key"),
        year_month_label("committer_date").alias("commit_month"),
    ).where(F.col("author_key").isNotNull())
    return keyed.groupBy("repo_id", "author_key", "commit_month").agg(F.count(F.lit(1)).alias("commits"))


def commit_hour_weekday_heatmap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository, distinct commits by weekday (0 Sunday) and hour of the author date."""
    d = distinct_commits(_commits(spark, landed_dir), F.col("repo_id"), author_date()).where(
        F.col("author_date").isNotNull()
    )
    return d.groupBy(
        "repo_id", weekday_index("author_date").alias("day_index"), F.hour("author_date").cast("bigint").alias("hour")
    ).agg(F.count(F.lit(1)).alias("commits"))


def bot_commit_share(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository and committer month: commits, bot commits and the bot share."""
    d = distinct_commits(
        _commits(spark, landed_dir), F.col("repo_id"), author_type(),
        F.col("author").isNull().alias("no_account"), author_name(), committer_date(),
    )
    bot = is_bot_commit("author_type", F.col("no_account"), "author_name")
    return d.groupBy("repo_id", year_month_label("committer_date").alias("commit_month")).agg(
        F.count(F.lit(1)).alias("commits"), F.count_if(bot).alias("bot_commits"),
    ).withColumn("bot_share", F.col("bot_commits") / F.col("commits"))


def conventional_commit_types(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository and committer month: distinct commits by conventional type of the first line."""
    d = distinct_commits(
        _commits(spark, landed_dir), F.col("repo_id"),
        conventional_type(F.col("commit.message")).alias("commit_type"), committer_date(),
    )
    return d.groupBy(
        "repo_id", year_month_label("committer_date").alias("commit_month"), "commit_type"
    ).agg(F.count(F.lit(1)).alias("commits"))


# ---------------------------------------------------------------- identities


def unlinked_commit_authors(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Emails on commits with no linked account, with the account they most often appear with."""
    d = distinct_commits(
        _commits(spark, landed_dir), F.col("repo_id"), author_id(),
        F.col("author").isNull().alias("no_account"), author_email(), author_date(),
    ).withColumn("email", normalized_email("author_email")).where(F.col("email").isNotNull())
    unlinked = d.where("no_account").groupBy("email").agg(
        F.count(F.lit(1)).alias("commits"), F.countDistinct("repo_id").alias("repos"),
        F.min("author_date").alias("first_seen"), F.max("author_date").alias("last_seen"),
    )
    pairs = d.where(~F.col("no_account") & F.col("author_id").isNotNull()).groupBy("email", "author_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Most frequent account per email; ties go to the smaller id (largest negated id).
    best = pairs.groupBy("email").agg(F.max(F.struct("n", (-F.col("author_id")).alias("neg"))).alias("b"))
    return unlinked.join(best, "email", "left").select(
        "email", "commits", "repos", "first_seen", "last_seen", (-F.col("b.neg")).alias("matched_author_id")
    )


def identity_links(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Identities (kind, value) and the links between an account id and an email on one commit."""
    d = distinct_commits(commits, author_id(), author_email()).withColumn(
        "email", nfc(normalized_email("author_email"))
    )
    ids = d.where(F.col("author_id").isNotNull()).select(
        F.lit("id").alias("kind"), F.col("author_id").cast("string").alias("value"), F.col("author_id").alias("num")
    )
    emails = d.where(F.col("email").isNotNull()).select(
        F.lit("email").alias("kind"), F.col("email").alias("value"), F.lit(None).cast("bigint").alias("num")
    )
    nodes = ids.unionByName(emails).distinct()
    links = d.where(F.col("author_id").isNotNull() & F.col("email").isNotNull()).select(
        F.struct(F.lit("id").alias("kind"), F.col("author_id").cast("string").alias("value")).alias("a"),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")).alias("b"),
    ).distinct()
    return nodes, links


def contributor_identity_resolution(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merge account ids and emails seen on the same commit into people, transitively.

    A person is named by the smallest account id of the group, or by its
    smallest email when the group has no account.
    """
    nodes, links = identity_links(_commits(spark, landed_dir))
    # Label order: any account id before any email, ids numerically, emails as text.
    label = F.struct(
        (F.col("kind") == "email").alias("is_email"),
        F.col("num").alias("num"),
        F.col("value").alias("value"),
    )
    vertices = nodes.select(F.struct("kind", "value").alias("node"), label.alias("label"))
    groups = connected_components(vertices, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return groups.select(
        F.col("node.kind").alias("identity_kind"), F.col("node.value").alias("identity"),
        F.when(F.col("label.is_email"), F.col("label.value"))
        .otherwise(F.col("label.num").cast("string")).alias("person"),
    )


# ---------------------------------------------------------------- cohorts and sessions


def contributor_cohorts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Committers grouped by the month of their first commit, and how many stay active later."""
    d = distinct_commits(_commits(spark, landed_dir), F.col("repo_id"), author_id(), committer_date()).where(
        F.col("author_id").isNotNull() & F.col("committer_date").isNotNull()
    )
    active = d.select("repo_id", "author_id", month_start("committer_date").alias("month")).distinct()
    first = active.groupBy("repo_id", "author_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("repo_id", "cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (
        active.join(first, ["repo_id", "author_id"])
        .groupBy("repo_id", "cohort", F.months_between("month", "cohort").cast("bigint").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_authors"))
    )
    return per_month.join(sizes, ["repo_id", "cohort"]).select(
        "repo_id", F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
        "active_authors", "cohort_size",
    )


#: Default gap that ends a work session.
SESSION_GAP = dt.timedelta(hours=2)


def commit_sessions(commits: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Work sessions per (repository, author): runs of commits no more than ``gap`` apart.

    A prolific author (a bot writes a twentieth of all commits) must not land
    in one task. So the timeline is cut into UTC days and each (repository,
    author, day) slice is ordered on its own. The last commit time of every
    slice is then carried to the next slice through a small window over
    per-day rows. A commit starts a session when the gap to the previous
    commit (in its slice or in an earlier slice) exceeds ``gap``. Its session
    is named by the latest session start at or before it, and that carry runs
    over per-day rows too.
    """
    gap_s = gap.total_seconds()
    d = distinct_commits(commits, F.col("repo_id"), author_id(), author_date()).where(
        F.col("author_id").isNotNull() & F.col("author_date").isNotNull()
    ).withColumn("day", F.to_date("author_date")).withColumn("t", F.unix_micros("author_date") / 1e6)
    who = ["repo_id", "author_id"]
    in_day = Window.partitionBy(*who, "day").orderBy("t")
    d = d.withColumn("prev_t", F.lag("t").over(in_day))
    days = d.groupBy(*who, "day").agg(F.max("t").alias("last_t"), F.min("t").alias("first_t"))
    across = Window.partitionBy(*who).orderBy("day")
    days = days.withColumn("carry_t", F.lag("last_t").over(across))
    d = d.join(days.select(*who, "day", "carry_t"), [*who, "day"])
    prev = F.coalesce(F.col("prev_t"), F.col("carry_t"))
    d = d.withColumn("starts", prev.isNull() | ((F.col("t") - prev) > gap_s))
    # A RANGE frame includes commits at the same time, so they share a session.
    d = d.withColumn(
        "start_in_day",
        F.max(F.when(F.col("starts"), F.col("t"))).over(
            in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    day_starts = d.groupBy(*who, "day").agg(F.max(F.when(F.col("starts"), F.col("t"))).alias("last_start"))
    day_starts = day_starts.withColumn(
        "carry_start",
        F.max("last_start").over(across.rowsBetween(Window.unboundedPreceding, -1)),
    )
    d = d.join(day_starts.select(*who, "day", "carry_start"), [*who, "day"])
    d = d.withColumn("session_t", F.coalesce(F.col("start_in_day"), F.col("carry_start")))
    return d.groupBy(*who, "session_t").agg(
        F.min("author_date").alias("session_start"), F.max("author_date").alias("session_end"),
        F.count(F.lit(1)).alias("commits"),
    ).select(*who, "session_start", "session_end", "commits")


def commit_bursts_sessions(spark: SparkSession, landed_dir: str, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each author's commits in a repository grouped into sessions split by gaps over ``gap``."""
    return commit_sessions(_commits(spark, landed_dir), gap)


# ---------------------------------------------------------------- estimates


#: Relative rank accuracy of the landing-lag percentiles (1 / accuracy).
LAG_PERCENTILE_ACCURACY = 10_000


def approx_landing_lag_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository: rows, and approximate median, 90th and 99th percentile landing lag in seconds."""
    c = _commits(spark, landed_dir)
    lag = (F.unix_micros("fetched_at") - F.unix_micros(F.col("commit.committer.date"))) / 1e6
    return c.select("repo_id", lag.alias("lag")).groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lag", [0.5, 0.9, 0.99], LAG_PERCENTILE_ACCURACY).alias("q")
    ).select("repo_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


#: Share of all distinct commits above which an author is a heavy committer.
HEAVY_SHARE = 1 / 1000


def approx_top_committers(spark: SparkSession, landed_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Authors with at least ``share`` of all distinct commits, and their commit counts.

    The counts come from a partial-then-final aggregate. Each map task sends one
    partial count per author it has seen, so memory and shuffle grow with the
    number of authors, not commits, and the result carries no counting error.
    """
    d = distinct_commits(_commits(spark, landed_dir), author_id())
    per_author = d.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("approx_commits")
    )
    # The threshold needs one number, the count of distinct commits.
    total = d.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return per_author.where(F.col("approx_commits") >= F.lit(total * share)).select("author_id", "approx_commits")


#: Largest sample per repository.
SAMPLE_SIZE = 100


def sample_commits_per_repo(spark: SparkSession, landed_dir: str, seed: int = 42, size: int = SAMPLE_SIZE) -> DataFrame:
    """Uniform sample of up to ``size`` distinct commits per repository, reproducible by ``seed``.

    Every distinct sha gets a seeded hash as its random key, and each
    repository keeps its ``size`` smallest keys. The rank filter runs as a group
    limit on each map partition before the shuffle, so a hot repository sends at
    most ``size`` rows per partition.
    """
    d = distinct_commits(_commits(spark, landed_dir), F.col("repo_id"))
    keyed = d.withColumn("_r", F.xxhash64(F.lit(seed), "sha"))
    rank = F.row_number().over(Window.partitionBy("repo_id").orderBy("_r", "sha"))
    return keyed.withColumn("_rank", rank).where(F.col("_rank") <= size).select("repo_id", "sha")


# ---------------------------------------------------------------- reconciliation


def reconcile_weekly_commits(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Weekly statistics of the latest fetch against distinct landed commits of the same weeks.

    A week is the range [week, week + 7 days). Both sides meet in an equi-join
    on (repository, UTC day). Each week row expands to the at most eight days
    it touches, and each commit falls on one day. The join is then filtered to
    the exact range, so weeks need not start at midnight. It merges its sides: the
    weeks' files are tiny for the rows they hold, and Spark would broadcast them.
    """
    configure(spark)
    weeks = latest_fetch(landed.week_stats(spark, landed_dir)).select("repo_id", "week", "total")
    day_span = F.sequence(
        F.to_date(F.timestamp_seconds("week")),
        F.to_date(F.timestamp_seconds(F.col("week") + SECONDS_PER_WEEK - 1)),
    )
    week_days = weeks.select("repo_id", "week", F.explode(day_span).alias("day"))
    d = distinct_commits(landed.commits(spark, landed_dir), F.col("repo_id"), author_date()).where(
        F.col("author_date").isNotNull()
    ).select("repo_id", "sha", F.to_date("author_date").alias("day"), F.unix_seconds("author_date").alias("t"),
             F.unix_micros("author_date").alias("t_us"))
    matched = week_days.hint("merge").join(d, ["repo_id", "day"]).where(
        (F.col("t_us") >= F.col("week") * 1_000_000) & (F.col("t_us") < (F.col("week") + SECONDS_PER_WEEK) * 1_000_000)
    )
    counted = matched.groupBy("repo_id", "week").agg(F.countDistinct("sha").alias("counted"))
    return weeks.join(counted, ["repo_id", "week"], "left").select(
        "repo_id", epoch_day_label("week").alias("week_start"), F.col("total").alias("stats_total"),
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        (F.col("total") - F.coalesce("counted", F.lit(0))).cast("bigint").alias("difference"),
    )
