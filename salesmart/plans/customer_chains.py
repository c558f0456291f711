"""Customer codes grouped into chains, although their names are spelled differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import name_key
from salesmart.operators.similar_names import one_edit_links, spread_smallest
from salesmart.session import checkpoint_root
from salesmart.sources.star import Star


def chains_of(customers: DataFrame) -> DataFrame:
    """Rows (customer_code, customer, chain, chain_codes), one per customer code.

    Codes belong to one chain if their names are equal but for case and surrounding white
    space, or differ by one character, also through others.  A chain bears the name that most
    of its codes carry, of equally frequent ones the first.  The work runs on the distinct
    names, so a name with very many codes costs no more than any other.  A null name is a
    chain of its own without a name.
    """
    checkpoint_root(customers.sparkSession)
    keyed = customers.select("customer_code", "customer", name_key("customer").alias("name"))
    names = keyed.groupBy("name").agg(F.count("*").alias("codes")).checkpoint()
    grouped = names.join(spread_smallest(names.select("name"), one_edit_links(names)), "name").checkpoint()
    # The smallest struct is the most frequent name, then the first in code point order.
    chains = grouped.groupBy("root").agg(
        F.min(F.struct(-F.col("codes"), "name"))["name"].alias("chain"), F.sum("codes").alias("chain_codes")
    )
    named = grouped.join(chains, "root").select("name", "chain", "chain_codes")
    unnamed = keyed.where("name is null").agg(F.count("*").alias("chain_codes")).where("chain_codes > 0")
    unnamed = unnamed.select(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("chain"), "chain_codes")
    every = named.unionByName(unnamed).withColumnRenamed("name", "chained")
    return keyed.join(every, F.col("name").eqNullSafe(F.col("chained"))).select("customer_code", "customer", "chain", "chain_codes")


def customer_chains(spark: SparkSession, path: str) -> DataFrame:
    """The chain of every customer code, so that reports count each chain once."""
    return chains_of(Star.read(spark, path).customers)


# Compares all pairs of distinct names, which only small tables allow.
CUSTOMER_CHAINS_SQL = r"""
WITH RECURSIVE keyed AS (
  SELECT customer_code, customer, lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) AS name FROM dim_customer
), names AS (SELECT name, count(*) AS codes FROM keyed GROUP BY name),
links AS (
  SELECT a.name, b.name AS near FROM names a JOIN names b
    ON a.name <> b.name AND abs(length(a.name) - length(b.name)) <= 1 AND least(length(a.name), length(b.name)) >= 5
), near_links AS (
  SELECT name, near FROM links, LATERAL (SELECT length(name) AS n, length(near) AS m),
    LATERAL (SELECT coalesce(min(i), least(n, m) + 1) AS first_gap FROM range(1, least(n, m) + 1) t(i) WHERE substr(name, i, 1) <> substr(near, i, 1))
  WHERE substr(name, first_gap + (n >= m)::INT) = substr(near, first_gap + (m >= n)::INT)
), reach AS (
  SELECT name, name AS other FROM names
  UNION SELECT r.name, l.near FROM reach r JOIN near_links l ON l.name = r.other
), roots AS (SELECT name, min(other) AS root FROM reach GROUP BY name),
chains AS (
  SELECT root, arg_min(name, (-codes, name)) AS chain, sum(codes)::BIGINT AS chain_codes FROM roots JOIN names USING (name) GROUP BY root
)
SELECT customer_code, customer, chain, chain_codes FROM keyed JOIN roots USING (name) JOIN chains USING (root)"""
