"""Training, scoring and persistence for price models.

A model only references journal entries, so its trees are not held on the driver. It includes its own feature
preprocessing, and is independent of both training row order and cluster size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from itertools import chain
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, transform, zeroifnull

from forecourt.ml import boosting, forest
from forecourt.ml.encoding import MAX_BINS, Preparation, TrainingSet
from forecourt.ml.features import (
    PREDICTOR_FEATURES,
    FeatureSet,
    add_comparison_features,
    prepare_predictor_rows,
)
from forecourt.ml.learners import Boosting, Forest, Learner
from forecourt.sources.journal import Journal
from forecourt.sources.storage import (
    is_finished,
    mark_finished,
    read_bytes,
    write_bytes,
)

PREDICTOR_TREES = 200

_MANIFEST = "model.json"
_LEARNER_MODULES = {Forest: forest, Boosting: boosting}

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class PriceModel:
    """Learners of the same type, each fitted per sample, where a sample is a group of rows sharing a ``by`` value.

    If ``derivation`` is set, it holds keyword arguments for ``add_comparison_features``, and the model derives those
    features at scoring time. ``notes`` is metadata saved with the model.
    """

    journal: Journal
    preparation: Preparation
    by: str | None
    learners: Sequence[Learner]
    profiles: str
    entries: Sequence[Sequence[str]]
    derivation: Mapping[str, object] | None = None
    notes: Mapping[str, object] = field(default_factory=dict)

    def prices(self, cars: DataFrame) -> DataFrame:
        """Add ``prices`` (one prediction per learner) and ``training_rows`` (the size of each car's training sample)."""
        inputs = (
            add_comparison_features(cars, **self.derivation)
            if self.derivation
            else cars
        )
        scored_df = self.preparation.encode(
            inputs, self.by, self.journal.table(self.profiles)
        )
        if self.entries:
            learner_module = _LEARNER_MODULES[type(self.learners[0])]
            num_numeric = len(self.preparation.features.numbers)
            scored_df = learner_module.estimate(
                scored_df, self.journal, self.entries, self.learners, num_numeric
            )
        else:
            scored_df = scored_df.withColumn("_labels", lit(None).cast("array<double>"))
        prices = transform("_labels", self.preparation.price).alias("prices")
        return scored_df.select(
            *cars.columns, prices, zeroifnull("_profile.rows").alias("training_rows")
        )


def fit_predictor(
    training_df: DataFrame,
    max_depth: int | None = None,
    max_bins: int = MAX_BINS,
    *,
    by: str | None = None,
    journal_dir: str | None = None,
) -> PriceModel:
    """Fit the random forest that predicts fair prices; see ``fit_price_model``."""
    preprocessing = Preparation(PREDICTOR_FEATURES.without(by), max_bins=max_bins)
    return fit_price_model(
        training_df,
        Forest(PREDICTOR_TREES, max_depth),
        preprocessing,
        by=by,
        journal_dir=journal_dir,
    )


def fit_price_model(
    training_df: DataFrame,
    learner: Learner,
    preprocessing: Preparation = Preparation(),
    *,
    by: str | None = None,
    journal_dir: str | None = None,
) -> PriceModel:
    """Fit a learner on all priced rows, or once per value of the ``by`` column, which scoring then also requires.

    Completed trees are checkpointed to ``journal_dir``, and a later fit on the same rows resumes from there.
    """
    journal = Journal.at(training_df.sparkSession, journal_dir)
    return fit_learners(TrainingSet(training_df, preprocessing, by, journal), [learner])


def fit_learners(
    training_set: TrainingSet,
    learners: Sequence[Learner],
    sample_names: Sequence[str] | None = None,
) -> PriceModel:
    """Fit learners of the same type in shared passes, on all samples or only those in ``sample_names``."""
    [learner_type] = set(map(type, learners))
    sample_ids = [
        i
        for i, sample in enumerate(training_set.samples)
        if sample_names is None or sample.name in sample_names
    ]
    entries = (
        _LEARNER_MODULES[learner_type].fit(training_set, sample_ids, learners)
        if sample_ids
        else []
    )
    return PriceModel(
        training_set.journal,
        training_set.preparation,
        training_set.by,
        learners,
        training_set.profiles,
        entries,
    )


def score_listings(
    model: PriceModel, cars: DataFrame, output_col: str = "fair_price"
) -> DataFrame:
    """Add the predicted price and ``training_rows``.

    The price is null if a numeric feature is missing or no model was fitted. An unseen or null category fails the
    equality test of every split on that feature.
    """
    return model.prices(cars).select(
        *cars.columns, get("prices", 0).alias(output_col), "training_rows"
    )


def save_model(model: PriceModel, path: str) -> None:
    """Save the model to ``path``, replacing any existing model. The old model's trees are left there unused.

    No journal entries are copied if the model was fitted with ``path`` as its journal directory.
    """
    target = Journal.at(model.journal.spark, path)
    for entry in (model.profiles, *chain(*model.entries)):
        model.journal.copy(entry, target)
    manifest = {
        name: getattr(model, name)
        for name in ("by", "profiles", "entries", "derivation", "notes")
    } | {
        "preparation": asdict(model.preparation),
        "learners": [
            [type(learner).__name__, asdict(learner)] for learner in model.learners
        ],
    }
    write_bytes(
        target.spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=2).encode()
    )
    mark_finished(target.spark, target.folder)


def load_model(spark: SparkSession, path: str) -> PriceModel:
    manifest = json.loads(read_bytes(spark, f"{path}/{_MANIFEST}"))
    learner_types = {cls.__name__: cls for cls in _LEARNER_MODULES}
    settings = manifest.pop("preparation")
    features = FeatureSet(
        **{name: tuple(columns) for name, columns in settings.pop("features").items()}
    )
    learners = [
        learner_types[type_name](**params)
        for type_name, params in manifest.pop("learners")
    ]
    return PriceModel(
        Journal.at(spark, path),
        Preparation(features, **settings),
        learners=learners,
        **manifest,
    )


def load_or_train_predictor(
    spark: SparkSession, model_dir: str, listings: DataFrame, max_depth: int | None
) -> PriceModel:
    """Load the predictor from ``model_dir``, training and saving it first if it does not exist."""
    if not is_finished(spark, model_dir):
        save_model(
            fit_predictor(
                prepare_predictor_rows(listings), max_depth, journal_dir=model_dir
            ),
            model_dir,
        )
    return load_model(spark, model_dir)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over the items in a thread pool, preserving order. A single fit leaves cores idle between passes."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
