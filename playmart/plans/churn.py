"""Which listeners are about to leave, learned from past weeks.

Each of the last weeks is looked at as if it were the coming one: what was
known of a listener at its start, and whether they played anything in it.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import wall_time
from playmart.sources.scratch import materialize

WEEKS = 4  # past weeks to learn from


def listeners_by_week(plays: DataFrame, until: datetime.datetime, weeks: int = WEEKS) -> DataFrame:
    """What was known of each listener at ``until`` (``week`` 0) and one week,
    two weeks ... before it: the logarithms of their plays a day (``rate``) and
    of the days since the last one (``pause``), and ``left``, 1.0 if they
    played nothing in the seven days that followed (NULL in week 0).

    Plays are first counted per user and day, so nothing gathers a user's plays."""
    last = wall_time(until - datetime.timedelta(microseconds=1))  # a day ends just before the next begins
    before = F.extract(F.lit("DAY"), last - F.col("start_time"))
    days = materialize(plays.groupBy("user_id", before.alias("days_before")).agg(F.count(F.lit(1)).alias("n")), "user-days")
    first = days.agg(F.max("days_before")).first()[0] or 0
    ago = F.col("days_before") - 7 * F.col("week")  # negative in the seven days to predict
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (
        days.select("*", F.explode(F.sequence(F.lit(0), F.lit(min(weeks, first // 7)))).alias("week"))
        .groupBy("user_id", "week")
        .agg(
            F.log((total(ago >= 0) + 0.5) / (first + 1 - 7 * F.col("week"))).alias("rate"),
            F.log1p(F.min(F.when(ago >= 0, ago))).alias("pause"),
            F.when(F.col("week") > 0, (total((ago < 0) & (ago >= -7)) == 0).cast("double")).alias("left"),
        )
        .where(F.col("pause").isNotNull())
    )


def predict_churn(plays: DataFrame, until: datetime.datetime, weeks: int = WEEKS) -> DataFrame:
    """How likely each listener is to play nothing in the seven days from
    ``until`` (UTC) on: user_id and churn, from 0 to 1.

    ``plays`` has user_id and start_time, a UTC time without a zone; those from
    ``until`` on are ignored. If no listener played before the last week, there
    is nothing to learn from, and churn is 0.5."""
    past = plays.where(F.col("start_time") < wall_time(until))
    listeners = materialize(listeners_by_week(past, until, weeks), "listeners-by-week")
    now, before = listeners.where("week = 0"), listeners.where("week > 0")
    if before.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("churn"))
    known = ["rate", "pause"]
    features = VectorAssembler(inputCols=known, outputCol="features")
    model = LogisticRegression(labelCol="left", maxIter=50).fit(features.transform(before))
    # written as a column, the prediction takes the fitted weights along and not the model with its training data
    odds = F.lit(model.intercept)
    for column, weight in zip(known, model.coefficients):
        odds = odds + F.col(column) * float(weight)
    # the last digits depend on the order in which tasks end
    return now.select("user_id", F.round(1 / (1 + F.exp(-odds)), 6).alias("churn"))
