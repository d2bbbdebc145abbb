"""What the comparison of models knows about a learner."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator

LABEL = "__label"


@dataclass(frozen=True)
class Candidate:
    """A named learner; ``make`` builds the estimator from the training rows' size and label spread."""

    name: str
    make: Callable[[int, float], Estimator]
    kind: str  # "classification" or "regression"
