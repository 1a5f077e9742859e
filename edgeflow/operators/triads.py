"""Triad census: how every three accounts follow each other.

The 16 types and their names are those of Holland and Leinhardt (1970).  Only
triads whose three pairs are all linked are enumerated, each from its vertex
of lowest degree, so hubs never pair all their neighbours.  The others follow
from sums: two links that meet in an account are counted from its numbers of
neighbours, minus those that a third link closes, and triads with one link or
none are what remains of all sets of three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.session import stored

# Directions of a linked pair (x, y).
X_FOLLOWS, Y_FOLLOWS, MUTUAL = 1, 2, 3


def _links(edges: DataFrame) -> DataFrame:
    """``x, y, kind``: each linked pair once, x ranked below y by (number of linked accounts, id)."""
    plain = edges.where(F.col("src") != F.col("dst"))
    low_follows = F.when(F.col("src") < F.col("dst"), X_FOLLOWS).otherwise(Y_FOLLOWS)
    pairs = stored(plain.groupBy(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y")).agg(F.bit_or(low_follows).alias("kind")))
    degree = pairs.select(F.explode(F.array("x", "y")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ranked = pairs.join(degree.select(F.col("v").alias("x"), F.col("n").alias("nx")), "x").join(
        degree.select(F.col("v").alias("y"), F.col("n").alias("ny")), "y"
    )
    in_order = F.col("nx") <= F.col("ny")
    return stored(
        ranked.select(
            F.when(in_order, F.col("x")).otherwise(F.col("y")).alias("x"),
            F.when(in_order, F.col("y")).otherwise(F.col("x")).alias("y"),
            F.when(in_order, F.col("kind")).otherwise(_turned(F.col("kind"))).alias("kind"),
            F.greatest("nx", "ny").alias("rank"),
        )
    )


def _turned(kind: Column) -> Column:
    """The kind of (y, x), given that of (x, y)."""
    return F.when(kind == MUTUAL, MUTUAL).otherwise(X_FOLLOWS + Y_FOLLOWS - kind)


def _closed(links: DataFrame) -> dict[str, int]:
    """Triads with three linked pairs, by type."""
    first = links.select("x", F.col("y").alias("b"), F.col("kind").alias("ab"), F.struct("rank", "y").alias("rb"))
    second = links.select("x", F.col("y").alias("c"), F.col("kind").alias("ac"), F.struct("rank", "y").alias("rc"))
    wedges = first.join(second, "x").where(F.col("rb") < F.col("rc")).select("b", "c", "ab", "ac")
    third = links.select(F.col("x").alias("b"), F.col("y").alias("c"), F.col("kind").alias("bc"))
    a_b, a_c, b_c = F.col("ab"), F.col("ac"), F.col("bc")
    mutual = sum((k == MUTUAL).cast("int") for k in (a_b, a_c, b_c))
    # One-sided follows that leave each account within the triad.
    leaves = [
        (a_b == X_FOLLOWS).cast("int") + (a_c == X_FOLLOWS).cast("int"),
        (a_b == Y_FOLLOWS).cast("int") + (b_c == X_FOLLOWS).cast("int"),
        (a_c == Y_FOLLOWS).cast("int") + (b_c == Y_FOLLOWS).cast("int"),
    ]
    most = F.greatest(*leaves)
    # With one mutual pair, the third account follows both, none or one of them.
    outsider = F.when(a_b == MUTUAL, leaves[2]).when(a_c == MUTUAL, leaves[1]).otherwise(leaves[0])
    kind = (
        F.when(mutual == 3, "300")
        .when(mutual == 2, "210")
        .when(mutual == 1, F.when(outsider == 2, "120D").when(outsider == 0, "120U").otherwise("120C"))
        .otherwise(F.when(most == 2, "030T").otherwise("030C"))
    )
    counted = wedges.join(third, ["b", "c"]).groupBy(kind.alias("type")).count()
    return {row["type"]: row["count"] for row in counted.collect()}


def triad_census(follows: DataFrame) -> DataFrame:
    """``type, triads``: for each of the 16 types, how many sets of three accounts have it.

    Accounts are all followers and followees of ``follows``, also those whose
    only followee is deleted.  Repeats and self-follows change nothing.
    """
    spark = follows.sparkSession
    n = follows.select(F.explode(F.array("follower", "followee")).alias("v")).where(F.col("v").isNotNull()).distinct().count()
    edges = follows.where(F.col("followee").isNotNull()).select(F.col("follower").alias("src"), F.col("followee").alias("dst"))
    links = _links(edges)
    sides = links.select(F.explode(F.array(F.struct(F.col("x").alias("v"), "kind"), F.struct(F.col("y").alias("v"), _turned(F.col("kind")).alias("kind")))).alias("s"))
    number = lambda kind: F.sum((F.col("s.kind") == kind).cast("long")).cast("decimal(18,0)")
    around = sides.groupBy("s.v").agg(number(X_FOLLOWS).alias("o"), number(Y_FOLLOWS).alias("i"), number(MUTUAL).alias("m"))
    total = lambda product: F.coalesce(F.sum(F.expr(product).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    # Links that meet in an account, by their kinds as it sees them; squares count each pair twice.
    sums = around.agg(*[total(p) for p in ("o * (o - 1)", "i * (i - 1)", "m * (m - 1)", "o * i", "m * i", "m * o", "o + i", "m")]).first()
    oo, ii, mm, oi, mi, mo, one_sided, mutual = map(int, sums)
    oo, ii, mm, one_sided, mutual = oo // 2, ii // 2, mm // 2, one_sided // 2, mutual // 2

    t = dict.fromkeys(("030T", "030C", "120D", "120U", "120C", "210", "300"), 0) | _closed(links)
    t["021D"] = oo - t["030T"] - t["120D"]
    t["021U"] = ii - t["030T"] - t["120U"]
    t["021C"] = oi - t["030T"] - 3 * t["030C"] - t["120C"]
    t["111D"] = mi - 2 * t["120D"] - t["120C"] - t["210"]
    t["111U"] = mo - 2 * t["120U"] - t["120C"] - t["210"]
    t["201"] = mm - t["210"] - 3 * t["300"]
    # The first two digits of a type are its numbers of mutual and one-sided pairs.
    t["012"] = one_sided * (n - 2) - sum(int(name[1]) * k for name, k in t.items())
    t["102"] = mutual * (n - 2) - sum(int(name[0]) * k for name, k in t.items() if name != "012")
    t["003"] = n * (n - 1) * (n - 2) // 6 - sum(t.values())
    rows = [(name, str(k)) for name, k in sorted(t.items())]
    return spark.createDataFrame(rows, "type string, triads string").select("type", F.col("triads").cast("decimal(38,0)").alias("triads"))
