"""Repository analytics over stars, forks, snapshots and weekly statistics.

Stars land again when star lists are re-read. "Distinct stars" are therefore
one row per (repository, user, starred_at) among rows with a user and a time.
A user who stars again later gives a second distinct star. Forks are one row
per fork id, from its latest landing.

Windows are partitioned by repository only over per-period or per-fetch
rows, never over raw events. Top-k rankings filter on ``row_number``, which
Spark runs as a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.calendar import epoch_day_label, month_start, year_month_label
from repopulse.plans.loads import contributor_rows
from repopulse.session import configure
from repopulse.sources import landed


def distinct_stars(stars: DataFrame) -> DataFrame:
    """One row per (repo_id, user_id, starred_at) with a user and a time."""
    return (
        stars.where(F.col("user.id").isNotNull() & F.col("starred_at").isNotNull())
        .select("repo_id", F.col("user.id").alias("user_id"), "starred_at")
        .distinct()
    )


def distinct_forks(forks: DataFrame) -> DataFrame:
    """One row per fork id from its latest landing (by landing time, then run)."""
    latest = F.max_by(F.struct("repo_id", "owner", "license", "topics", "created_at"), F.struct("fetched_at", "load_id"))
    return forks.groupBy("id").agg(latest.alias("f")).select("id", "f.*")


def _stars(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    return distinct_stars(landed.stars(spark, landed_dir))


def _forks(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    return distinct_forks(landed.forks(spark, landed_dir))


# ---------------------------------------------------------------- snapshots


def repo_overview_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every snapshot's star and fork counters with the change since the previous snapshot."""
    configure(spark)
    s = landed.snapshots(spark, landed_dir)
    prev = Window.partitionBy("repo_id").orderBy("fetched_at")
    return s.select(
        "repo_id", "fetched_at", "full_name",
        F.col("stargazers_count").alias("stars"), F.col("forks_count").alias("forks"),
        (F.col("stargazers_count") - F.lag("stargazers_count").over(prev)).alias("stars_delta"),
        (F.col("forks_count") - F.lag("forks_count").over(prev)).alias("forks_delta"),
    )


def repo_rename_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Runs of equal names in each repository's snapshots, in fetch order.

    The gaps-and-islands form: the difference between a snapshot's position in
    the repository and its position among snapshots with the same name stays
    constant along a run of that name.
    """
    configure(spark)
    s = landed.snapshots(spark, landed_dir)
    overall = F.row_number().over(Window.partitionBy("repo_id").orderBy("fetched_at"))
    within = F.row_number().over(Window.partitionBy("repo_id", "full_name").orderBy("fetched_at"))
    return (
        s.select("repo_id", "full_name", "fetched_at", (overall - within).alias("_island"))
        .groupBy("repo_id", "full_name", "_island")
        .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
             F.count(F.lit(1)).alias("snapshots"))
        .drop("_island")
    )


def reconcile_star_counters(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Latest reported star counter per repository against distinct stargazers landed up to it."""
    configure(spark)
    latest = landed.snapshots(spark, landed_dir).groupBy("repo_id").agg(
        F.max_by("stargazers_count", "fetched_at").alias("counter"), F.max("fetched_at").alias("snapshot_at")
    )
    stars = landed.stars(spark, landed_dir).where(
        F.col("user.id").isNotNull() & F.col("starred_at").isNotNull()
    ).select("repo_id", F.col("user.id").alias("user_id"), "starred_at")
    counted = (
        stars.join(latest.select("repo_id", "snapshot_at"), "repo_id")
        .where(F.col("starred_at") <= F.col("snapshot_at"))
        .groupBy("repo_id").agg(F.countDistinct("user_id").alias("counted"))
    )
    return latest.join(counted, "repo_id", "left").select(
        "repo_id", "snapshot_at", "counter", F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        (F.col("counter") - F.coalesce("counted", F.lit(0))).cast("bigint").alias("difference"),
    )


# ---------------------------------------------------------------- star series


#: Length of the trailing star window, in days.
VELOCITY_DAYS = 28


def star_velocity_28d(spark: SparkSession, landed_dir: str, days: int = VELOCITY_DAYS) -> DataFrame:
    """Per repository and day from first to last star day: new stars and the trailing-window count."""
    per_day = _stars(spark, landed_dir).groupBy("repo_id", F.to_date("starred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stars")
    )
    spans = per_day.groupBy("repo_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = spans.select("repo_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = calendar.join(per_day, ["repo_id", "day"], "left").select(
        "repo_id", "day", F.coalesce("stars", F.lit(0)).cast("bigint").alias("stars")
    )
    trailing = Window.partitionBy("repo_id").orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return filled.withColumn("stars_28d", F.sum("stars").over(trailing).cast("bigint"))


#: Repositories per month in the growth ranking.
TOP_REPOS = 10


def top_growing_repos_monthly(spark: SparkSession, landed_dir: str, top: int = TOP_REPOS) -> DataFrame:
    """For each month, the repositories with the most new distinct stars, ranked."""
    per_month = _stars(spark, landed_dir).groupBy(
        year_month_label("starred_at").alias("star_month"), "repo_id"
    ).agg(F.count(F.lit(1)).alias("new_stars"))
    rank = F.row_number().over(
        Window.partitionBy("star_month").orderBy(F.desc("new_stars"), "repo_id")
    )
    return per_month.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select(
        "star_month", "rank", "repo_id", "new_stars"
    )


#: Relative standard error target of the distinct-stargazer sketches (log2 of HLL buckets).
HLL_LG_K = 14


def approx_distinct_stargazers_monthly(spark: SparkSession, landed_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct stargazers per repository and month from mergeable HLL sketches.

    With 2^14 buckets the relative standard error is under 1%. Small
    cardinalities stay in the sketch's exact list mode. Per-month sketches
    can be stored and merged into any coarser period without rereading stars.
    """
    sketches = _stars(spark, landed_dir).groupBy(
        "repo_id", year_month_label("starred_at").alias("star_month")
    ).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return sketches.select(
        "repo_id", "star_month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_users")
    )


#: Months of history fitted and months forecast.
FIT_MONTHS = 12
FORECAST_MONTHS = 3


def forecast_star_growth(
    spark: SparkSession, landed_dir: str, fit_months: int = FIT_MONTHS, horizon: int = FORECAST_MONTHS
) -> DataFrame:
    """Straight-line forecast of cumulative stars for the next months, per repository.

    Months run from a repository's first to its last star month with empty
    months filled. The cumulative count of the last ``fit_months`` months is
    fitted by ordinary least squares against the month index. The fit is five
    sums in one aggregate.
    """
    per_month = _stars(spark, landed_dir).groupBy("repo_id", month_start("starred_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spans = per_month.groupBy("repo_id").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    months = spans.select(
        "repo_id", "m1", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = months.join(per_month, ["repo_id", "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    order = Window.partitionBy("repo_id").orderBy("month")
    series = filled.withColumn("cum", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "x", F.months_between("month", "m1").cast("double")
    ).where(F.col("x") > -fit_months)
    fit = series.groupBy("repo_id", "m1").agg(
        F.count(F.lit(1)).alias("k"), F.sum("x").alias("sx"), F.sum("cum").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("cum")).alias("sxy"),
    ).where(F.col("k") >= 3)
    slope = (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("k") * F.col("sxx") - F.col("sx") ** 2)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("k"))
    ahead = fit.select("repo_id", "m1", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "repo_id",
        F.date_format(F.add_months("m1", F.col("h")), "yyyy-MM").alias("target_month"),
        (F.col("a") + F.col("b") * F.col("h")).cast("double").alias("predicted_cumulative"),
    )


# ---------------------------------------------------------------- forks


def fork_license_mix(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository and normalised license key: distinct forks."""
    f = _forks(spark, landed_dir)
    lic = F.coalesce(F.lower(F.trim(F.col("license.key"))), F.lit("none"))
    return f.groupBy("repo_id", lic.alias("license")).agg(F.count(F.lit(1)).alias("forks"))


def fork_topic_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository and normalised topic: distinct forks carrying it."""
    f = _forks(spark, landed_dir)
    topics = f.select("repo_id", "id", F.explode("topics").alias("t")).select(
        "repo_id", "id", F.lower(F.regexp_replace("t", r"^\s+|\s+$", "")).alias("topic")
    ).where(F.col("topic").isNotNull() & (F.col("topic") != ""))
    return topics.distinct().groupBy("repo_id", "topic").agg(F.count(F.lit(1)).alias("forks"))


def forkers_who_starred(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository: distinct fork owners and how many of them also starred it."""
    owners = _forks(spark, landed_dir).where(F.col("owner.id").isNotNull()).select(
        "repo_id", F.col("owner.id").alias("user_id")
    ).distinct()
    starrers = _stars(spark, landed_dir).select("repo_id", "user_id").distinct().withColumn("starred", F.lit(True))
    return owners.join(starrers, ["repo_id", "user_id"], "left").groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("forkers"), F.count("starred").alias("starred")
    ).withColumn("share", F.col("starred") / F.col("forkers"))


# ---------------------------------------------------------------- contributors and weeks


#: Contributors per repository in the ranked leaderboard.
TOP_CONTRIBUTORS = 10


def contributor_leaderboard_top10(spark: SparkSession, landed_dir: str, top: int = TOP_CONTRIBUTORS) -> DataFrame:
    """The top contributors of each repository's current list, ranked, ties by smaller id."""
    configure(spark)
    current = contributor_rows(landed.contributor_lists(spark, landed_dir)).where(
        F.col("id").isNotNull() & F.col("contributions").isNotNull()
    )
    per_id = current.groupBy("repo_id", "id").agg(
        F.max_by("login", "contributions").alias("login"), F.max("contributions").alias("contributions")
    )
    rank = F.row_number().over(Window.partitionBy("repo_id").orderBy(F.desc("contributions"), "id"))
    return per_id.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select(
        "repo_id", "rank", F.col("id").alias("contributor_id"), "login", "contributions"
    )


def weekly_commit_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All-time weekly commits per repository, newest fetch winning where fetches overlap."""
    configure(spark)
    w = landed.week_stats(spark, landed_dir)
    best = w.groupBy("repo_id", "week").agg(
        F.max_by(F.struct("total", "fetched_at"), "fetched_at").alias("b")
    )
    running = Window.partitionBy("repo_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return best.select(
        "repo_id", epoch_day_label("week").alias("week_start"), F.col("b.total").alias("weekly_commits"),
        F.col("b.fetched_at").alias("source_fetched_at"),
    ).withColumn("cumulative_commits", F.sum("weekly_commits").over(running).cast("bigint")).select(
        "repo_id", "week_start", "weekly_commits", "cumulative_commits", "source_fetched_at"
    )


def repo_activity_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One dashboard row per repository seen in any table.

    Each table is reduced to one row per repository first. The four
    reductions then meet in a single union and group, so there is one shuffle
    and no chain of outer joins.
    """
    configure(spark)
    snaps = landed.snapshots(spark, landed_dir)
    nul_l = F.lit(None).cast("bigint")
    nul_t = F.lit(None).cast("timestamp")
    nul_s = F.lit(None).cast("string")
    snap = snaps.groupBy("repo_id").agg(
        F.max_by("full_name", "fetched_at").alias("full_name"),
        F.max_by("stargazers_count", F.when(F.col("stargazers_count").isNotNull(), F.col("fetched_at"))).alias("stars_counter"),
    ).select("repo_id", "full_name", "stars_counter", nul_l.alias("stargazers"), nul_l.alias("forks"),
             nul_l.alias("commits"), nul_l.alias("committers"), nul_t.alias("first_commit_at"), nul_t.alias("last_commit_at"))
    whole_star = F.when(F.col("starred_at").isNotNull(), F.col("user.id"))
    stars = landed.stars(spark, landed_dir).groupBy("repo_id").agg(F.countDistinct(whole_star).alias("stargazers")).select(
        "repo_id", nul_s.alias("full_name"), nul_l.alias("stars_counter"), "stargazers", nul_l.alias("forks"),
        nul_l.alias("commits"), nul_l.alias("committers"), nul_t.alias("first_commit_at"), nul_t.alias("last_commit_at"))
    forks = landed.forks(spark, landed_dir).groupBy("repo_id").agg(F.countDistinct("id").alias("forks")).select(
        "repo_id", nul_s.alias("full_name"), nul_l.alias("stars_counter"), nul_l.alias("stargazers"), "forks",
        nul_l.alias("commits"), nul_l.alias("committers"), nul_t.alias("first_commit_at"), nul_t.alias("last_commit_at"))
    commits = landed.commits(spark, landed_dir).groupBy("repo_id").agg(
        F.countDistinct("sha").alias("commits"), F.countDistinct(F.col("author.id")).alias("committers"),
        F.min(F.col("commit.author.date")).alias("first_commit_at"),
        F.max(F.col("commit.committer.date")).alias("last_commit_at"),
    ).select("repo_id", nul_s.alias("full_name"), nul_l.alias("stars_counter"), nul_l.alias("stargazers"),
             nul_l.alias("forks"), "commits", "committers", "first_commit_at", "last_commit_at")
    zero = F.lit(0).cast("bigint")
    return snap.unionByName(stars).unionByName(forks).unionByName(commits).groupBy("repo_id").agg(
        F.max("full_name").alias("full_name"),
        F.max("stars_counter").alias("stars_counter"),
        F.coalesce(F.max("stargazers"), zero).alias("stargazers"),
        F.coalesce(F.max("forks"), zero).alias("forks"),
        F.coalesce(F.max("commits"), zero).alias("commits"),
        F.coalesce(F.max("committers"), zero).alias("committers"),
        F.max("first_commit_at").alias("first_commit_at"),
        F.max("last_commit_at").alias("last_commit_at"),
    )


#: Share of all contributions the bus factor must cover.
BUS_FACTOR_SHARE = 0.5


def contributor_bus_factor(spark: SparkSession, landed_dir: str, share: float = BUS_FACTOR_SHARE) -> DataFrame:
    """Per repository: how few contributors of the current list make up ``share`` of its contributions.

    Contributors are the list's non-null ids, each counted once with its
    largest contribution count. Ranked by contributions, the bus factor is the
    smallest rank whose running sum reaches ``share`` of the total. A low
    number means the work rests on few people.

    Ranking every contributor of a huge repository would sort its whole list
    in one task. So the list is first reduced, with a partial aggregate, to a
    histogram: how many contributors have each contribution count. The
    running sums then run over those values. A repository has at most about
    sqrt(2 * total) distinct values. Within the value where the running sum
    crosses the threshold, the number of extra contributors needed is a
    division.
    """
    configure(spark)
    current = contributor_rows(landed.contributor_lists(spark, landed_dir)).where(
        F.col("id").isNotNull() & F.col("contributions").isNotNull()
    )
    per_id = current.groupBy("repo_id", "id").agg(F.max("contributions").alias("c"))
    hist = per_id.groupBy("repo_id", "c").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("repo_id").orderBy(F.desc("c"))
    upto = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("repo_id")
    hist = (
        hist.withColumn("cum_sum", F.sum(F.col("c") * F.col("n")).over(upto))
        .withColumn("cum_n", F.sum("n").over(upto))
        .withColumn("total", F.sum(F.col("c") * F.col("n")).over(whole))
    )
    threshold = F.col("total") * F.lit(share)
    before_sum = F.col("cum_sum") - F.col("c") * F.col("n")
    before_n = F.col("cum_n") - F.col("n")
    extra = F.when(
        (F.col("c") > 0) & (threshold > before_sum), F.ceil((threshold - before_sum) / F.col("c"))
    ).otherwise(F.lit(1))
    crossing = F.when(F.col("cum_sum") >= threshold, before_n + extra)
    return hist.groupBy("repo_id").agg(
        F.sum("n").cast("bigint").alias("contributors"),
        F.max("total").cast("bigint").alias("total_contributions"),
        F.min(crossing).cast("bigint").alias("bus_factor"),
        F.try_divide(F.max("c").cast("double"), F.max("total").cast("double")).alias("top_share"),
    )


def forkers_who_contributed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per repository: fork owners who later authored commits in it, and how soon after forking.

    Both sides are first reduced to one row per (repository, user): the
    owner's first fork time, and the author's commit times. They then meet in
    one equi-join on (repository, user), so a hot repository spreads over its
    users. The delay averages partially.
    """
    configure(spark)
    from repopulse.plans.commit_analytics import distinct_commits

    forkers = _forks(spark, landed_dir).where(F.col("owner.id").isNotNull()).groupBy(
        "repo_id", F.col("owner.id").alias("user_id")
    ).agg(F.min("created_at").alias("forked_at"))
    commits = distinct_commits(
        landed.commits(spark, landed_dir), F.col("repo_id"), F.col("author.id").alias("user_id"),
        F.col("commit.author.date").alias("authored_at"),
    ).where(F.col("user_id").isNotNull() & F.col("authored_at").isNotNull())
    after = commits.join(forkers, ["repo_id", "user_id"]).where(F.col("authored_at") >= F.col("forked_at"))
    first = after.groupBy("repo_id", "user_id").agg(
        ((F.unix_micros(F.min("authored_at")) - F.unix_micros(F.min("forked_at"))) / 86_400e6).alias("days")
    )
    per_repo = first.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("contributed"), F.avg("days").alias("avg_days_to_first_commit")
    )
    return forkers.groupBy("repo_id").agg(F.count(F.lit(1)).alias("forkers")).join(per_repo, "repo_id", "left").select(
        "repo_id", "forkers", F.coalesce("contributed", F.lit(0)).cast("bigint").alias("contributed"),
        (F.coalesce("contributed", F.lit(0)) / F.col("forkers")).alias("share"),
        "avg_days_to_first_commit",
    )


#: Weeks of history an anomaly is measured against, and how many standard deviations count.
ANOMALY_WEEKS = 12
ANOMALY_SIGMAS = 3.0


def weekly_commit_anomalies(
    spark: SparkSession, landed_dir: str, weeks: int = ANOMALY_WEEKS, sigmas: float = ANOMALY_SIGMAS
) -> DataFrame:
    """Weeks whose commits stray more than ``sigmas`` standard deviations from the trailing mean.

    Runs over the all-time weekly series. Each week is compared with the
    ``weeks`` weeks before it, and only weeks with that much history and a
    non-zero spread are judged. The window runs over one repository's weeks,
    which are bounded by time, not by commits.
    """
    series = weekly_commit_history(spark, landed_dir)
    trailing = Window.partitionBy("repo_id").orderBy("week_start").rowsBetween(-weeks, -1)
    scored = (
        series.withColumn("trailing_weeks", F.count("weekly_commits").over(trailing))
        .withColumn("trailing_mean", F.avg("weekly_commits").over(trailing))
        .withColumn("trailing_std", F.stddev_samp("weekly_commits").over(trailing))
        .where((F.col("trailing_weeks") == weeks) & (F.col("trailing_std") > 0))
        .withColumn("z", (F.col("weekly_commits") - F.col("trailing_mean")) / F.col("trailing_std"))
    )
    return scored.where(F.abs("z") > sigmas).select(
        "repo_id", "week_start", "weekly_commits", "trailing_mean", "trailing_std", "z"
    )


#: Relative rank accuracy of the monthly growth percentiles (1 / accuracy).
GROWTH_PERCENTILE_ACCURACY = 10_000


def star_growth_percentiles_monthly(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per calendar month: how new distinct stars spread across the repositories that gained any.

    Each repository's monthly gain is one aggregate row. The percentiles over
    a month's repositories come from ``percentile_approx``, a mergeable
    sketch, so a month with millions of repositories never sorts in one task.
    """
    per_repo = _stars(spark, landed_dir).groupBy(
        year_month_label("starred_at").alias("star_month"), "repo_id"
    ).agg(F.count(F.lit(1)).alias("new_stars"))
    q = F.percentile_approx("new_stars", [0.5, 0.9, 0.99], GROWTH_PERCENTILE_ACCURACY)
    return per_repo.groupBy("star_month").agg(
        F.count(F.lit(1)).alias("repos"), q.alias("q"), F.max("new_stars").alias("max_new_stars")
    ).select(
        "star_month", "repos", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_new_stars",
    )
