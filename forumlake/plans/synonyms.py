"""Tags under the names that approved synonyms give them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.tags import distinct_tags
from forumlake.operators.versions import latest_versions
from forumlake.session import checkpoint_root


def final_names(synonyms: DataFrame) -> DataFrame:
    """(tag, final) for every name that an approved synonym renames.

    Of several renames of one name the last approved counts, then the greater
    id.  Names that lead into a loop get the loop's smallest name.

    Each round doubles the steps that every name has taken and keeps the
    smallest name on its way.  After as many steps as there are names, each
    is at its end or in its loop, and the same number of steps from there
    pass the whole loop.
    """
    checkpoint_root(synonyms.sparkSession)
    approved = synonyms.where("approval_date is not null and source_tag_name != target_tag_name")
    last = Window.partitionBy("source_tag_name").orderBy(F.desc("approval_date"), F.desc("id"))
    renames = approved.withColumn("place", F.row_number().over(last)).where("place = 1").select(F.col("source_tag_name").alias("tag"), F.col("target_tag_name").alias("at"))
    ends = renames.select(F.col("at").alias("tag")).distinct().join(renames, "tag", "left_anti")
    steps = renames.select("tag", "at", F.least("tag", "at").alias("least")).unionByName(ends.select("tag", F.col("tag").alias("at"), F.col("tag").alias("least")))
    steps = steps.checkpoint()

    def ahead(df: DataFrame) -> DataFrame:
        return df.select(F.col("tag").alias("at"), F.col("at").alias("next"), F.col("least").alias("next_least"))

    for _ in range(steps.count().bit_length()):
        steps = steps.join(ahead(steps), "at").select("tag", F.col("next").alias("at"), F.least("least", "next_least").alias("least")).checkpoint()
    return steps.join(ahead(steps), "at").join(renames.select("tag"), "tag").select("tag", F.col("next_least").alias("final"))


def merge_tag_synonyms(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Questions per final tag name, each counted once, and how many names they use for it.  ``names``: tag, final."""
    questions = latest_versions(posts, ["id", "post_type_id", "tags"]).where("post_type_id = 1")
    used = questions.select("id", F.explode(distinct_tags("tags")).alias("tag")).join(names, "tag", "left")
    return used.groupBy(F.coalesce("final", "tag").alias("tag")).agg(F.count_distinct("id").alias("n_questions"), F.count_distinct(used["tag"]).alias("n_names"))
