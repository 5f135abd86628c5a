"""proxfit: regularised linear models trained on Spark tables with an accelerated proximal method.

Labelled rows stay in a stored Spark DataFrame; each training pass is one Spark job that folds
partitions into partial loss and gradient sums. The package is laid out as:

- ``proxfit.sources``: reading, validating and storing examples, sparse examples, stored
  models, named settings and the feature catalog;
- ``proxfit.functions``: losses and penalties;
- ``proxfit.operators``: the distributed pass, scoring and the lazy loss/gradient aggregates;
- ``proxfit.plans``: training (the solver), comparisons, sweeps, resumable and batch runs;
- ``proxfit.ml``: a ``pyspark.ml`` Estimator and Model;
- ``proxfit.jobs``: ready-made jobs over a folder of the standard tables.
"""

import sys

from proxfit.functions.losses import Hinge, Huber, LeastSquares, Logistic, MarginLoss, Multinomial
from proxfit.functions.penalties import L1, L2, Box, L2Explicit, NoPenalty, NonNegative, Penalty
from proxfit.operators.passes import Pass



def ship_to_executors() -> None:
    """Send this package's code to executors with each task instead of importing it there.

    Use it when the package is installed only where the Spark driver runs: the functions that
    passes run on executors are then pickled by value. Where the package is installed on every
    executor (the usual cluster set-up), this is not needed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


__all__ = [
    "ship_to_executors",
    "Box",
    "Hinge",
    "Huber",
    "L1",
    "L2",
    "L2Explicit",
    "LeastSquares",
    "Logistic",
    "MarginLoss",
    "Multinomial",
    "NoPenalty",
    "NonNegative",
    "Pass",
    "Penalty",
]
