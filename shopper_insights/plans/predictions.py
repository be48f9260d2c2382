"""Jobs that predict the latest month to measure themselves, and write predictions for the coming one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import forecasts, returns
from ..sources.sinks import kept, save_model, write_table


def latest_month(monthly: DataFrame) -> int:
    """Number of the latest month in a monthly table; 1 if it is empty."""
    return monthly.agg(F.max("month")).first()[0] or 1


def _predict_returns(events: DataFrame, counted: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Return probabilities of the latest and the coming month, both by the model saved at ``model_path``."""
    activity = kept(returns.monthly_activity(events), "monthly_activity")
    month = latest_month(activity)
    model = returns.fit_returns(activity, month, counted)
    save_model(model, model_path)
    latest, coming = (returns.return_probabilities(model, activity, m, counted) for m in (month, month + 1))
    return latest, coming.drop("returned")


def churn_prediction(events: DataFrame, model_path: str, coming_path: str) -> DataFrame:
    """Users known before the latest month, whether they stayed away in it, and how likely that was before it.

    The model saved at ``model_path`` (replaced) is fitted on earlier months alone. The table at ``coming_path``
    (replaced) has every user's probability to stay away in the month after the latest.
    """
    latest, coming = _predict_returns(events, "events", model_path)
    away = (1 - F.col("probability")).alias("churn_probability")
    write_table(coming.select("user_id", away), coming_path)
    return latest.select("user_id", (~F.col("returned")).alias("churned"), away)


def repeat_purchase_prediction(events: DataFrame, model_path: str, coming_path: str) -> DataFrame:
    """Earlier buyers, whether they bought again in the latest month, and how likely that was before it.

    Paths are treated as in :func:`churn_prediction`.
    """
    latest, coming = _predict_returns(events, "purchases", model_path)
    again = F.col("probability").alias("repeat_probability")
    write_table(coming.select("user_id", again), coming_path)
    return latest.select("user_id", F.col("returned").alias("bought_again"), again)


def product_interest_forecast(events: DataFrame, coming_path: str) -> DataFrame:
    """Interest in each known product in the latest month beside its forecast from the months before.

    The way of forecasting is chosen on earlier months. The table at ``coming_path`` (replaced) has every product's
    forecast for the month after the latest, made in the way that fits best with the latest month known too.
    """
    interest = kept(forecasts.monthly_interest(events), "monthly_interest")
    month = latest_month(interest)
    latest, coming = (forecasts.forecast_interest(interest, m, forecasts.best_blend(interest, m)) for m in (month, month + 1))
    write_table(coming.drop("actual_interest"), coming_path)
    return latest
