"""Which wallets get liquidated next, learned from what happened after earlier dates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.config import COUNT_COLUMNS, USD_COLUMNS
from creditlens.functions import finite_or_zero

DAY = 86_400


def traits(wallets: DataFrame) -> DataFrame:
    """``wallets`` with a vector ``traits`` of what each had done by its ``cutoff``.

    Counts and amounts span many orders of magnitude, so they enter as logarithms. One that is
    not finite, as an exported amount can be, enters as 0.
    """
    cutoff = F.unix_timestamp("cutoff")
    values = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in (*COUNT_COLUMNS, *USD_COLUMNS, "total_transactions")}
    values |= {
        "idle": F.log1p((cutoff - F.unix_timestamp("last_transaction_date")) / DAY),
        "age": F.log1p((cutoff - F.unix_timestamp("first_transaction_date")) / DAY),
        "ratio": F.col("borrow_to_repay_ratio"),
        "fell": F.col("liquidation_flag").cast("double"),
    }
    own = {f"_{name}": finite_or_zero(value) for name, value in values.items()}
    assembler = VectorAssembler(inputCols=list(own), outputCol="traits", handleInvalid="error")
    return assembler.transform(wallets.withColumns(own)).drop(*own)


def liquidation_forecast(past: DataFrame, current: DataFrame, reg: float = 0.001) -> DataFrame:
    """``userWallet``, its ``probability`` of liquidation and ``liquidated_later`` for each row of ``current``.

    Both tables hold wallet features at a ``cutoff`` and whether the wallet was ``liquidated_later``;
    a logistic regression learns from ``past`` alone. If that holds one outcome only, its share is
    the forecast for all wallets, and 0 without rows.
    """
    label = F.col("liquidated_later").cast("double")
    share, kinds = past.agg(F.coalesce(F.avg(label), F.lit(0.0)), F.count_distinct(label)).first()
    if kinds < 2:
        return current.select("userWallet", F.lit(share).alias("probability"), "liquidated_later")
    model = LogisticRegression(featuresCol="traits", labelCol="label", regParam=reg).fit(traits(past).withColumn("label", label))
    found = model.transform(traits(current))
    return found.select("userWallet", vector_to_array("probability")[1].alias("probability"), "liquidated_later")
