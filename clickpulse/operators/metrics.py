"""Job metrics observed while data flows, without a second pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observe_counts(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to a DataFrame.

    They are computed by the same pass that runs the job; on a stream they
    appear in every micro-batch's progress under ``observedMetrics[name]``.
    On a batch job, read them from the returned ``Observation`` after an action.
    """
    obs = Observation(name)
    return df.observe(obs, *[v.alias(k) for k, v in metrics.items()]), obs


def observe_named(df: DataFrame, name: str, metrics: dict[str, Column]) -> DataFrame:
    """Metrics published under ``name`` without a driver-side ``Observation``.

    A stream reports them in each micro-batch's progress (``observedMetrics``);
    a batch job delivers them to registered query-execution listeners.
    """
    return df.observe(name, *[v.alias(k) for k, v in metrics.items()])
