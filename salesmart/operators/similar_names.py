"""Names that differ by one character, found through shared keys instead of comparing all pairs.

A name with a character replaced equals the original once that character is left out of
both; a name with a character inserted equals the original once it is left out.  So every
name is listed with each of its characters left out, and equal entries meet in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_links(names: DataFrame, name_col: str = "name", least_length: int = 5) -> DataFrame:
    """Rows (name, near) that link the distinct ``names`` within one inserted, deleted or replaced character.

    Names shorter than ``least_length`` code points have no links.  Names that differ only at
    the same place are all linked to the first of them, not each with each: links join the
    right names directly or through others, and their number grows with the length of all
    names.  Entries are compared by a digest, since long names have many of them.
    """
    length = F.char_length("name")
    fit = names.select(F.col(name_col).alias("name")).where(length >= least_length)
    without = fit.select("name", F.explode(F.sequence(F.lit(1), length)).alias("place")).select(
        "name",
        "place",
        F.md5(F.concat(F.substring("name", F.lit(1), F.col("place") - 1), F.substring("name", F.col("place") + 1, length))).alias("rest"),
    )
    first = without.groupBy("place", "rest").agg(F.min("name").alias("near"), F.count("*").alias("n")).where("n > 1")
    replaced = without.join(first, ["place", "rest"]).where("name != near").select("name", "near")
    shorter = fit.select(F.col("name").alias("near"), F.md5("name").alias("rest"))
    return replaced.unionByName(without.join(shorter, "rest").select("name", "near")).distinct()


def spread_smallest(names: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (name, root): root is the smallest name that links reach from ``name``, itself included.

    In each pass a name takes the smallest root among its neighbours, then that root's own
    root, so the passes stay few even along a long chain of typing errors.  Every pass is
    stored in the checkpoint folder.
    """
    both = links.unionByName(links.select(F.col("near").alias("name"), F.col("name").alias("near"))).checkpoint()
    linked = both.select("name").distinct()
    roots = linked.withColumn("root", F.col("name"))
    changed = 1
    while changed:
        near = both.join(roots.select(F.col("name").alias("near"), "root"), "near").groupBy("name").agg(F.min("root").alias("best"))
        nearest = roots.join(near, "name").select("name", "root", F.least("root", "best").alias("best"))
        ahead = roots.select(F.col("name").alias("best"), F.col("root").alias("next"))
        passed = nearest.join(ahead, "best").select("name", F.col("root").alias("before"), F.least("best", "next").alias("root")).checkpoint()
        changed = passed.where("root != before").count()
        roots = passed.drop("before")
    return names.join(roots, "name", "left").select("name", F.coalesce("root", "name").alias("root"))
