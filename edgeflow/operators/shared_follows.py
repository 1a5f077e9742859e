"""How long two friends followed the same accounts at the same time.

Of two friends, the one who follows fewer accounts is expanded, and each account
found is looked up under the other.  A celebrity's many friends so never multiply
with a long list of its own.

Every followed account has one of 64 marks.  An account found whose mark none of the
other friend's accounts has is not shared, and is dropped before the look-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.events import utc_instant
from edgeflow.operators.skew import salted_join
from edgeflow.session import written


def shared_follow_periods(history: DataFrame, until: Column) -> DataFrame:
    """``low, high, shared_accounts, shared_seconds`` for every two friends who shared a followed account.

    ``history`` holds ``follower, followee, valid_from, valid_to``, the periods of a
    pair apart from each other.  Two different accounts with any period between
    them are friends.  Periods without a start are otherwise left out, and those
    that last end at ``until``.
    """
    instant = lambda name: utc_instant(name) if history.schema[name].dataType.typeName() == "timestamp_ntz" else F.col(name)
    plain = history.where(F.col("follower") != F.col("followee"))
    friends = plain.select(F.least("follower", "followee").alias("low"), F.greatest("follower", "followee").alias("high")).distinct()
    spans = written(
        plain.withColumn("valid_to", F.coalesce("valid_to", until))
        .select("follower", "followee", F.unix_micros(instant("valid_from")).alias("from"), F.unix_micros(instant("valid_to")).alias("to"))
        .where("from < to")
    )
    # Friends without periods of their own share nothing.
    mark = F.expr("shiftleft(1L, cast(pmod(xxhash64(followee), 64) AS int))")
    n = spans.groupBy("follower").agg(F.count("*").alias("n"), F.bit_or(mark).alias("marks"))
    sized = friends.join(n.toDF("low", "n_low", "low_marks"), "low").join(n.toDF("high", "n_high", "high_marks"), "high")
    small = F.col("n_low") <= F.col("n_high")
    either = lambda one, other, name: F.when(small, F.col(one)).otherwise(F.col(other)).alias(name)
    alike = F.col("low_marks").bitwiseAND(F.col("high_marks"))
    asked = written(sized.where(alike != 0).select(either("low", "high", "follower"), either("high", "low", "friend"), alike.alias("marks")))
    own = salted_join(asked, spans, "follower").where(F.col("marks").bitwiseAND(mark) != 0).drop("marks")
    other = spans.select(F.col("follower").alias("friend"), "followee", F.col("from").alias("other_from"), F.col("to").alias("other_to"))
    both = own.join(other, ["friend", "followee"]).withColumn("micros", F.least("to", "other_to") - F.greatest("from", "other_from"))
    per_account = both.where("micros > 0").groupBy("follower", "friend", "followee").agg(F.sum("micros").alias("micros"))
    return per_account.groupBy(F.least("follower", "friend").alias("low"), F.greatest("follower", "friend").alias("high")).agg(
        F.count("*").alias("shared_accounts"), (F.sum("micros") / 1_000_000).alias("shared_seconds")
    )
