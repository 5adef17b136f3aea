"""Many-to-one joins that stay balanced when one key holds many rows.

A shuffle join sends every row of a key to one task.  When one key (a test
device, say) owns a large share of the rows, that task does that share of the
work alone.  ``many_to_one_join`` finds keys with more than a fixed share of
all rows, spreads their rows over as many salt values as they have such shares,
and copies only those keys' rows on the other side once per salt value.  Every
other key joins on salt 0.  Each row of the many side still meets exactly the
rows of the one side it would meet in the plain join, so the result is the
plain join's result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The share of all rows that one task may get of one key.  Fewer than 1 / share
# keys can have more, so the list of hot keys is small at every input size.
HOT_SHARE = 0.001

SALT, _SALTS = "_salt", "_salts"


def hot_keys(many: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Non-NULL keys with more than ``share`` of all rows, and the number of
    salt values (``_salts``) that brings each part under it.  Counts are
    combined map-side, so the shuffle carries one row per key and map task."""
    part = many.agg(F.count(F.lit(1)) * F.lit(share)).scalar()
    return (many.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .select(key, F.ceil(F.col("_rows") / part).cast("int").alias(_SALTS))
            .where(F.col(_SALTS) > 1))


def salted_sides(many: DataFrame, one: DataFrame, key: str,
                 salt_columns: Sequence[str] | None = None,
                 share: float = HOT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_salt``, to be joined on ``key`` and that.

    ``salt_columns`` (default: every column of ``many``) choose a row's salt
    through a hash, so the salt is the same when a task is rerun.  NULL keys
    match nothing; their rows are spread as well."""
    columns = list(salt_columns or many.columns)
    hot = F.broadcast(hot_keys(many, key, share))
    salts = F.when(F.col(key).isNull(), F.lit(round(1 / share))) \
        .otherwise(F.coalesce(F.col(_SALTS), F.lit(1)))
    salted_many = (many.join(hot, key, "left")
                   .withColumn(SALT, F.pmod(F.xxhash64(*columns), salts).cast("int"))
                   .drop(_SALTS))
    copies = F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)
    salted_one = (one.join(hot, key, "left")
                  .withColumn(SALT, F.explode(copies))
                  .drop(_SALTS))
    return salted_many, salted_one


def many_to_one_join(many: DataFrame, one: DataFrame, key: str, how: str = "inner",
                     salt_columns: Sequence[str] | None = None,
                     share: float = HOT_SHARE) -> DataFrame:
    """``many.join(one, key, how)`` for ``how`` in inner or left, with the
    rows of hot keys spread over several tasks (see :func:`salted_sides`)."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    salted_many, salted_one = salted_sides(many, one, key, salt_columns, share)
    return salted_many.join(salted_one, [key, SALT], how).drop(SALT)
