"""Registry of all built-in analyses, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from solvara.plans import (
    evaluation,
    explanation,
    features,
    ingest,
    modelling,
    profiling,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (ingest, profiling, features, explanation, modelling, evaluation)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
