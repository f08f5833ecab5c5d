"""Customer names that may be misspellings of each other.

Two names are within two edits only if deleting at most two characters from each can make
them equal. Joining on what is left after such deletions finds all of them without
comparing all names. Long names have too many such remainders, but also
long parts that two edits can't all touch, and those are joined on instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import nfc, utrim
from quarry.plans.accounts import current_accounts, distinct_changes, empty_log, empty_state, merge_changes
from quarry.session import stored
from quarry.sources.tables import Tables

MAX_EDITS = 2
LONG_NAME = 40


def name_counts(accounts: DataFrame) -> DataFrame:
    """Each name, without regard to case, Unicode form and white space, with its number of accounts."""
    name = utrim(F.regexp_replace(F.lower(nfc("display_name")), r"(?U)\s+", " "))
    return (accounts.select(name.alias("name")).where("name <> ''").groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_accounts")))


def _without(text: Column, at: Column) -> Column:
    """``text`` without its character at ``at``, counted from 1."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def short_keys(names: DataFrame) -> DataFrame:
    """Hashes of what is left of each name after deleting up to MAX_EDITS characters."""
    def shortened(rest: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length(rest)), lambda at: F.when(at == 0, rest).otherwise(_without(rest, at)))

    left = F.array("name")
    for _ in range(MAX_EDITS):
        left = F.array_distinct(F.flatten(F.transform(left, shortened)))
    return names.select("name", F.explode(left).alias("rest")).select("name", F.xxhash64("rest").alias("key"))


def long_pairs(names: DataFrame) -> DataFrame:
    """Pairs whose longer name has over LONG_NAME characters and shares one of its thirds, moved by two places at most."""
    n, parts = F.length("name"), MAX_EDITS + 1
    third = names.where(n > LONG_NAME).select("name", n.alias("n"), F.explode(F.array(*map(F.lit, range(parts)))).alias("part"))

    def start(part: Column, length: Column) -> Column:
        return F.floor(part * length / parts).cast("int")

    def key(text: str, at: Column, part: Column, length: Column) -> Column:
        return F.xxhash64(part, length, F.substring(text, at + 1, start(part + 1, length) - start(part, length)))

    part, length = F.col("part"), F.col("n")
    held = third.select(F.col("name").alias("other"), key("name", start(part, length), part, length).alias("key"))
    probes = (names.where(n > LONG_NAME - MAX_EDITS)
              .select("name", F.explode(F.sequence(n, n + MAX_EDITS)).alias("n")).where(F.col("n") > LONG_NAME)
              .select("name", "n", F.explode(F.array(*map(F.lit, range(parts)))).alias("part"))
              .select("name", "n", "part", F.explode(F.array(*map(F.lit, range(-MAX_EDITS, MAX_EDITS + 1)))).alias("move"))
              .select("name", "n", "part", (start(part, length) + F.col("move")).alias("at")).where("at >= 0")
              .select("name", key("name", F.col("at"), part, length).alias("key")))
    return probes.join(held, "key").select("name", "other")


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of different ``names`` (name, n_accounts) that one or two edits turn into each other."""
    names = stored(names, "names")
    keys = stored(short_keys(names.where(F.length("name") <= LONG_NAME)), "name_keys")
    pairs = keys.join(keys.select("key", F.col("name").alias("other")), "key").where("name < other").select("name", "other")
    long = long_pairs(names).where("name <> other").select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other"))
    near = (pairs.unionByName(long).withColumn("distance", F.levenshtein("name", "other", MAX_EDITS))
            .where("distance > 0").distinct())
    a = names.select("name", F.col("n_accounts").alias("n_accounts_a"))
    b = names.select(F.col("name").alias("other"), F.col("n_accounts").alias("n_accounts_b"))
    return near.join(a, "name").join(b, "other").select(
        F.col("name").alias("name_a"), F.col("other").alias("name_b"), "distance", "n_accounts_a", "n_accounts_b")


def account_name_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of current accounts that may be misspellings of each other."""
    changes = distinct_changes(Tables(spark, base_dir).account_changes)
    state, _ = merge_changes(empty_state(spark), empty_log(spark), changes)
    return similar_names(name_counts(current_accounts(state)))
