"""The forecast model: a random forest that predicts items sold from weekday, hour and category.

The model is trained on the demand table, which only contains cells with sales, so it never predicts 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.demand.baskets import CELL_KEY_COLUMNS
from orderloom.demand.layout import DEMAND_TABLE
from orderloom.demand.totals import find_first_demand_snapshot, read_demand
from orderloom.session import checkpoint
from orderloom.sources.snapshots import Export, Snapshot

MODEL = "model"

# Lower bound for maxBins, which is raised as needed to one bin per category plus one for unseen categories.
MIN_BINS = 32
CELLS_PER_PARTITION = 5_000


@dataclass(frozen=True, order=True)
class ForestSettings:
    num_trees: int = 20
    max_depth: int = 10
    seed: int = 42


class StoredModel(NamedTuple):
    version: int
    model: PipelineModel


class ModelStore:
    """Versioned model storage at one location. A new model replaces the previous one only once fully written."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._loaded: StoredModel | None = None

    def snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.location)

    def store(self, model: PipelineModel, trained_on: dict | None = None) -> Snapshot:
        """Store a model and its category encoding as the latest version."""
        return self.snapshot().commit(
            {MODEL: Export(model.save)}, trained_on=trained_on
        )

    def load(self) -> StoredModel:
        """Return the latest model and its version. The model is cached until the version changes."""
        snapshot = self.snapshot()
        cached = self._loaded
        if cached is None or cached.version != snapshot.version:
            cached = self._loaded = StoredModel(
                snapshot.version, PipelineModel.load(snapshot.path(MODEL))
            )
        return cached


def filter_training_cells(demand: DataFrame) -> DataFrame:
    """Drop cells with a null weekday or hour. Out-of-range values are kept."""
    return demand.dropna(subset=["day_of_week", "hour_of_day"])


def count_cells_per_category(cells: DataFrame) -> DataFrame:
    return cells.groupBy("category").agg(F.count("*").alias("cell_count"))


def fit_encoding(cells: DataFrame) -> PipelineModel:
    """Fit a pipeline that adds ``category_index`` and a ``features`` vector of weekday, hour and that index.

    Categories are indexed from 0 by descending cell count, then by name. Unseen and null categories share
    the next index.
    """
    return _build_feature_pipeline(_collect_category_frequencies(cells))


def fit_forest(
    cells: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit the encoding and the random forest once each on all ``cells``. The result is reproducible on any cluster."""
    frequencies = _collect_category_frequencies(cells)
    if not frequencies:
        raise ValueError("there is no demand to learn from")
    # Bootstrap sampling depends on partitioning and row order, so derive both from the data alone.
    num_partitions = 1 + sum(frequencies.values()) // CELLS_PER_PARTITION
    sorted_cells = checkpoint(
        cells.repartition(num_partitions, *CELL_KEY_COLUMNS).sortWithinPartitions(
            CELL_KEY_COLUMNS
        )
    )
    regressor = RandomForestRegressor(
        labelCol="items_count",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=max(MIN_BINS, len(frequencies) + 1),
        seed=settings.seed,
    )
    # Tree training fails with more categories than rows, so omit the unseen-category index when fitting.
    forest = regressor.fit(
        _build_feature_pipeline(frequencies, unseen="error").transform(sorted_cells)
    )
    return PipelineModel(
        [
            *_build_feature_pipeline(frequencies).stages,
            forest,
            _build_clipping_stage(forest, sorted_cells),
        ]
    )


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction as ``output_col``, or null if weekday or hour is null. Ranges are not validated."""
    weekday = F.col("_asked.day_of_week")
    hour = F.col("_asked.hour_of_day")
    model_input = df.select(F.struct("*").alias("_asked"), *CELL_KEY_COLUMNS).fillna(
        0, ["day_of_week", "hour_of_day"]
    )
    prediction = F.when(weekday.isNotNull() & hour.isNotNull(), F.col("prediction"))
    return model.transform(model_input).select("_asked.*", prediction.alias(output_col))


def train_model(
    demand_locations: Sequence[str],
    models: ModelStore,
    settings: ForestSettings = ForestSettings(),
) -> Snapshot:
    """Fit a model on the first available demand table and store it.

    Skip training if the latest model was fitted on the same table with the same settings.
    """
    totals = find_first_demand_snapshot(models.spark, demand_locations)
    trained_on = {"demand": totals.path(DEMAND_TABLE), **asdict(settings)}
    model_snapshot = models.snapshot()
    if model_snapshot.state.get("trained_on") == trained_on:
        return model_snapshot
    return models.store(
        fit_forest(filter_training_cells(read_demand(totals)), settings),
        trained_on=trained_on,
    )


def _collect_category_frequencies(cells: DataFrame) -> dict[str, int]:
    """Collect the cell count per category to the driver.

    The result is small: categories are column names, and the model has to hold them all anyway.
    """
    return dict(count_cells_per_category(cells).collect())


def _build_clipping_stage(
    forest: RandomForestRegressionModel, cells: DataFrame
) -> SQLTransformer:
    """Build the pipeline stage that clips predictions to the range of the training labels.

    A tree with an empty bootstrap sample predicts 0, which is never a label, so it is excluded from the average.
    """
    min_label, max_label = cells.agg(F.min("items_count"), F.max("items_count")).first()
    num_nonempty_trees = sum(
        tree.depth > 0 or tree.predict(Vectors.zeros(len(CELL_KEY_COLUMNS))) != 0
        for tree in forest.trees
    )
    average_expr = f"prediction * ({forest.getNumTrees} / {max(num_nonempty_trees, 1)})"
    clipped_expr = f"least(greatest({average_expr}, {min_label}), {max_label})"
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {clipped_expr} AS prediction FROM __THIS__"
    )


def _build_feature_pipeline(
    frequencies: dict[str, int], unseen: str = "keep"
) -> PipelineModel:
    labels = sorted(
        frequencies, key=lambda category: (-frequencies[category], category)
    )
    indexer = StringIndexerModel.from_labels(
        labels, "category", "category_index", handleInvalid=unseen
    )
    assembler = VectorAssembler(
        inputCols=["day_of_week", "hour_of_day", "category_index"], outputCol="features"
    )
    return PipelineModel([indexer, assembler])
