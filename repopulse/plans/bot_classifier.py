"""Flag bot-like authors among commits that have no linked account.

Linked accounts carry their type (Bot or User), which gives labelled
examples. Each author, an account id or a normalised email, becomes one row of
features. The features are shares over the author's distinct commits plus
their volume, all computed by one aggregation. A logistic regression from
Spark MLlib is trained on the linked authors and scores every email seen
only on unlinked commits. Training and scoring are distributed. The class
weight balances the rare Bot label so that the model does not learn
"always User".
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.people import conventional_type, normalized_email
from repopulse.plans.commit_analytics import author_date, author_email, author_name, distinct_commits
from repopulse.session import configure
from repopulse.sources import landed

FEATURES = (
    "name_bot_suffix", "name_has_bot", "email_has_bot", "email_noreply", "routine_share", "merge_share",
    "night_share", "weekend_share", "message_length", "volume",
)

#: Score at or above which an author is flagged.
BOT_THRESHOLD = 0.5


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def author_features(commits: DataFrame) -> DataFrame:
    """One feature row per author: ``author_kind`` (id or email), ``author``, ``label`` (1 bot, 0 user, null unknown)."""
    d = distinct_commits(
        commits, F.col("author.id").alias("author_id"), F.col("author.type").alias("author_type"),
        author_name(), author_email(), author_date(), F.col("commit.message").alias("message"),
    )
    name = F.lower(F.trim("author_name"))
    email = normalized_email("author_email")
    kind = conventional_type("message")
    keyed = d.select(
        F.when(F.col("author_id").isNotNull(), F.lit("id")).otherwise(F.lit("email")).alias("author_kind"),
        F.coalesce(F.col("author_id").cast("string"), email).alias("author"),
        F.when(F.col("author_type") == "Bot", 1.0).when(F.col("author_type").isNotNull(), 0.0).alias("label"),
        name.alias("name"), email.alias("email"), kind.alias("kind"), "author_date", "message",
    ).where(F.col("author").isNotNull())
    return keyed.groupBy("author_kind", "author").agg(
        F.max("label").alias("label"),
        F.count(F.lit(1)).alias("commits"),
        _share(F.col("name").endswith("[bot]")).alias("name_bot_suffix"),
        _share(F.col("name").contains("bot")).alias("name_has_bot"),
        _share(F.col("email").contains("bot")).alias("email_has_bot"),
        _share(F.col("email").contains("noreply")).alias("email_noreply"),
        _share(F.col("kind").isin("chore", "build", "ci")).alias("routine_share"),
        _share(F.col("kind") == "merge").alias("merge_share"),
        _share(F.hour("author_date") < 6).alias("night_share"),
        _share(F.dayofweek("author_date").isin(1, 7)).alias("weekend_share"),
        F.avg(F.log1p(F.length("message"))).alias("message_length"),
    ).withColumn("volume", F.log1p("commits")).fillna(0.0, subset=list(FEATURES))


def _with_weights(train: DataFrame) -> DataFrame:
    """Weight each class by the inverse of its share, from one small aggregate."""
    counts = {row["label"]: row["n"] for row in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weights = {label: total / (len(counts) * n) for label, n in counts.items()}
    expr = F.lit(1.0)
    for label, w in weights.items():
        expr = F.when(F.col("label") == label, F.lit(w)).otherwise(expr)
    return train.withColumn("weight", expr)


def fit_bot_model(train: DataFrame):
    """Fit the scaled logistic regression on labelled author rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(_with_weights(train))


def score(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("bot_score", vector_to_array("probability")[1])


def classify_bot_committers(spark: SparkSession, landed_dir: str, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Emails seen only on unlinked commits, with a learned bot score and flag."""
    configure(spark)
    feats = author_features(landed.commits(spark, landed_dir)).checkpoint()
    model = fit_bot_model(feats.where(F.col("label").isNotNull()))
    unlinked = feats.where(F.col("author_kind") == "email")
    return score(model, unlinked).select(
        F.col("author").alias("email"), "commits", F.col("bot_score").cast("double").alias("bot_score"),
        (F.col("bot_score") >= threshold).alias("is_bot"),
    )


def holdout_accuracy(spark: SparkSession, landed_dir: str, seed: int = 7, test_share: float = 0.3) -> dict[str, float]:
    """Train on part of the linked authors and report accuracy and bot recall on the rest."""
    configure(spark)
    labelled = author_features(landed.commits(spark, landed_dir)).where(F.col("label").isNotNull()).checkpoint()
    split = F.xxhash64(F.lit(seed), "author") % 1000 < int(test_share * 1000)
    test, train = labelled.where(split), labelled.where(~split)
    predicted = score(fit_bot_model(train), test).withColumn(
        "guess", F.when(F.col("bot_score") >= BOT_THRESHOLD, 1.0).otherwise(0.0)
    )
    row = predicted.agg(
        F.avg(F.when(F.col("guess") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.sum(F.when((F.col("label") == 1.0) & (F.col("guess") == 1.0), 1.0).otherwise(0.0)).alias("tp"),
        F.sum(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("bots"),
    ).first()
    return {"accuracy": row["accuracy"], "bot_recall": (row["tp"] / row["bots"]) if row["bots"] else float("nan"),
            "test_bots": row["bots"]}
