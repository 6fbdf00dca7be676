"""First-level scores for a second model, none of them from a model that saw the row."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_hash_int
from eventfold.operators.models import fit_together
from eventfold.session import cut_lineage

#: Fits a model on training rows and returns what scores other rows: a function that adds the column ``score``.
Fitter = Callable[[DataFrame], Callable[[DataFrame], DataFrame]]


def out_of_fold_scores(train: DataFrame, others: DataFrame, fitters: dict[str, Fitter], key: str,
                       folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Scores of several kinds of model for training rows and for other rows, one column per kind.

    Rows are dealt to folds by a hash of ``key``. Each model is fitted on all folds but one and scores that one, so a
    training row is never scored by a model that learned from it. Other rows get the mean over the fold models.
    ``key`` must name each row. Returns both tables with the key and the score columns.
    """
    fold = keyed_hash_int(key) % folds
    pairs = [(name, f) for name in fitters for f in range(folds)]
    models = dict(zip(pairs, fit_together(train.sparkSession, [
        lambda name=name, f=f: fitters[name](train.where(fold != f)) for name, f in pairs])))

    def collect(rows_of: Callable[[int], DataFrame]) -> DataFrame:
        scored = [models[name, f](rows_of(f)).select(key, *[(F.col("score") if n == name else F.lit(None).cast("double")).alias(n) for n in fitters])
                  for name, f in pairs]
        return cut_lineage(reduce(DataFrame.unionByName, scored).groupBy(key).agg(*[F.avg(n).alias(n) for n in fitters]))

    return collect(lambda f: train.where(fold == f)), collect(lambda f: others)
