"""Take rows out by id without sending the rows that stay.

The ids to drop set bits in a table of fixed size, by hash. A row whose bit
isn't set stays for certain and stays where it is; only the others are joined
with the ids. The more ids there are, the more rows are joined, and the result
is always exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the table: 8 MB, enough for some ten million ids.
SLOTS = 1 << 26
#: Bits in each of the bitmaps that Spark makes.
BITMAP = 1 << 15


def _slot(row_id: Column) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(SLOTS)) + 1


def without_ids(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``, a single column of longs.

    Columns are unchanged and rows without an id stay.
    """
    dropped = dropped.toDF("_dropped")
    slot = _slot(F.col("_dropped"))
    bitmaps = dropped.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros(SLOTS // 8, np.uint8)
    for bucket, bits in bitmaps.collect():
        table[(bucket - 1) * BITMAP // 8 : bucket * BITMAP // 8] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        places = slots.to_numpy(np.int64) - 1
        return pd.Series((shared.value[places >> 3] >> (places & 7)) & 1 == 1)

    row_id = F.col("_row")[id_col].cast("long")
    rows = docs.select(F.struct(*docs.columns).alias("_row")).withColumn(
        "_joined", row_id.isNotNull() & is_set(_slot(F.coalesce(row_id, F.lit(0))))
    )
    joined = rows.filter("_joined").join(dropped, row_id == F.col("_dropped"), "left_anti")
    return rows.filter("NOT _joined").unionAll(joined).select("_row.*")
