"""Hyperparameters for the random forest and gradient boosting learners."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. If ``max_depth`` is None, trees grow until no split reduces their error."""

    trees: int = 200
    max_depth: int | None = None
    min_leaf_rows: int = 1
    split_features: Literal["all", "half", "sqrt"] = "all"

    def features_per_split(self, num_features: int) -> int:
        return max(
            {
                "all": num_features,
                "half": num_features // 2,
                "sqrt": math.isqrt(num_features),
            }[self.split_features],
            1,
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with squared error loss."""

    leaves: int = 31
    learning_rate: float = 0.1
    rounds: int = 100
    min_leaf_rows: int = 20

    @property
    def max_depth(self) -> int:
        """The smallest depth that can hold ``leaves`` leaves. Trees grow level-wise up to this depth."""
        return (self.leaves - 1).bit_length()


Learner = Forest | Boosting
