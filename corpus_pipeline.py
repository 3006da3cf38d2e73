"""From raw documents to training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame. All but
the last return the columns of ``documents``:

1. ``toxicity`` drops documents scored as toxic;
2. ``quality_rules`` drops documents that fail the counting rules or whose text is
   unusual for its language;
3. ``near_duplicates`` keeps one document of each group of near duplicates;
4. ``repeated_passages`` cuts out every string of 200 bytes that occurs more than once;
5. ``packing`` cuts the remaining texts into sequences of 2048 tokens.

:func:`run` applies them one after the other. Each result is written as Parquet to the
cluster's shared folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.packing import pack_documents
from repopulse.llm.perplexity import judge_documents
from repopulse.llm.repeats import readable_text, remove_repeats
from repopulse.llm.simhash import one_of_each_group
from repopulse.llm.tables import read_table, tokenizer_path
from repopulse.llm.toxicity import score_toxicity
from repopulse.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    return score_toxicity(docs, read_table(spark, folder, "labels")).where("_score < 0.5").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs).where("_quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their repeated passages; those of which nothing is left go."""
    kept = remove_repeats(docs).withColumn("text", readable_text(F.col("_kept.text"))).where("length(text) > 0")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
