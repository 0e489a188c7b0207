"""From raw documents to training shards, in five stages.

Each stage takes all that the one before kept, and its decisions take effect:
documents without a recognisable language go, one document of each group of
near duplicates stays, passages of benchmark items are cut out, sources are
repeated or thinned to their target weights, and what is left is packed into
shards of equal size.

Every stage but the last returns the columns of ``documents``. Between stages
the documents are written as Parquet under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language, mixing, near_duplicates, sharding
from tillroll.llm.joins import join_narrow, settled
from tillroll.session import new_work_dir
from tillroll.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognised language; it fills in ``lang`` where that is null.

    Languages are learned from the rows that have ``lang``. If none has, no
    language can be told: all documents with a letter stay, and ``lang`` stays null.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    lang = F.coalesce("doc.lang", "lang_pred")
    return found.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, of those with the smallest id, and all rows without an id.

    Rows are told apart by a number of their own, as an id may come twice, with
    the same text or another one.
    """
    # Stored, since the numbers could differ each time they are computed.
    target = f"{new_work_dir(spark, 'numbered')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(target)
    rows = spark.read.parquet(target)
    named = rows.where("doc_id is not null")
    groups = near_duplicates.near_duplicate_groups(named.select(F.col("_row").alias("doc_id"), "text"))
    members = settled(groups.select(F.col("doc_id").alias("_row"), "component_id").join(named.select("_row", "doc_id"), "_row"))
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("first"), F.count("*").alias("n"))
    repeats = join_narrow(members, first.where("n > 1").drop("n"), ["component_id"]).where("_row != first").select("_row")
    return join_narrow(rows, repeats, ["_row"], "left_anti").drop("_row")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark; those that are mostly such passages go."""
    clean = decontamination.decontaminated(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def pack_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``shard``; a column of that name is replaced."""
    return sharding.with_shard(docs.drop("shard")).select("doc.*", "shard")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, target = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
