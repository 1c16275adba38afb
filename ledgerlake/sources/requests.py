"""The API request log: requests of one route, each request once, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_copies(requests: DataFrame) -> DataFrame:
    """``requests`` without redelivered copies; a log without request_ids has none left."""
    return requests.dropDuplicates(["request_id"]) if "request_id" in requests.columns else requests


def requests_for(requests: DataFrame, method: str, route: str | tuple[str, ...]) -> DataFrame:
    """Requests of one method and route (or routes), redelivered copies dropped.

    Copies of a request share its request_id and every other field, so one
    partial aggregation per request_id removes them without a sort.
    """
    routes = (route,) if isinstance(route, str) else tuple(route)
    picked = requests.where((F.col("method") == method) & F.col("route").isin(*routes))
    return without_copies(picked)
