"""Fusion of image embeddings with location and date features, using MLlib's multilayer perceptron (MLP).

The hidden layer can learn patterns that a linear head cannot, such as a region or a season within a region.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel as Perceptron,
)
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    lit,
    stack,
    transform,
)

from fieldmark import filesystem
from fieldmark.functions.chance import DEFAULT_SEED, uniform
from fieldmark.functions.paths import base_name
from fieldmark.functions.vectors import argmax, cross_entropy
from fieldmark.kernels.networks import Network
from fieldmark.learning import head
from fieldmark.learning.passes import ready_for_passes
from fieldmark.learning.picture_models import ImageClassifierTrainer, p_hybrid
from fieldmark.learning.runs import EpochCheckpoint, RunLog
from fieldmark.learning.states import StateIndicators
from fieldmark.operators.features import PHOTO_FEATURES, located_photo_facts
from fieldmark.operators.joins import lookup_join
from fieldmark.operators.pictures import accepted
from fieldmark.operators.scoring import with_embeddings
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sources.models import network_to_table, network_from_table
from fieldmark.validation import InputError

FUSION_SETTINGS = head.TrainingSettings(epochs=8)

_MODEL_METADATA_FILE = "model.json"


def with_tabular_features(samples: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``tabular`` (the ``PHOTO_FEATURES``) and ``state``, dropping samples whose first sheet row lacks them."""
    joined_df = lookup_join(
        samples.withColumn("name", base_name("path")),
        located_photo_facts(sheets),
        ["name"],
        "inner",
    )
    return joined_df.select(
        *samples.columns, array(*PHOTO_FEATURES).alias("tabular"), "state"
    )


@dataclass(frozen=True)
class InputLayout:
    """Layout of the MLP input: the standardized embedding and ``PHOTO_FEATURES``, then sparse state indicators."""

    means: list[float]
    deviations: list[float]
    states: StateIndicators

    @property
    def size(self) -> int:
        """The input dimension."""
        return len(self.means) + self.states.size

    def add_to(self, samples: DataFrame, embedding_col: str = "features") -> DataFrame:
        """Add the ``inputs`` vector column to samples returned by ``with_tabular_features``."""
        means = lit(self.means)
        stds = lit(self.deviations)
        scaled = transform(
            concat(embedding_col, "tabular"),
            lambda value, i: (value - means[i]) / stds[i],
        )
        features_df = self.states.add_to(samples).withColumn(
            "numbers", array_to_vector(scaled)
        )
        # Without size metadata, VectorAssembler infers sizes from the first row and fails on an empty DataFrame.
        vector_sizes = {"numbers": len(self.means), "indicators": self.states.size}
        for name, size in vector_sizes.items():
            features_df = features_df.withMetadata(
                name, {"ml_attr": {"num_attrs": size}}
            )
        return (
            VectorAssembler(inputCols=list(vector_sizes), outputCol="inputs")
            .transform(features_df)
            .drop(*vector_sizes)
        )


@dataclass(frozen=True)
class FusionModel:
    """The backbone, classes, input layout and MLP needed to score images together with their label sheets."""

    network: Network
    classes: list[str]
    layout: InputLayout
    perceptron: Perceptron

    def score(self, files: DataFrame, sheets: DataFrame) -> DataFrame:
        """Replace ``content`` with ``p_hybrid`` for each valid image whose first sheet row has a location and date."""
        passthrough_cols = [name for name in files.columns if name != "content"]
        samples = materialize(accepted(with_embeddings(files, self.network)))
        scored_df = _with_outputs(
            self.layout.add_to(with_tabular_features(samples, sheets)),
            logits=self.perceptron,
        )
        return scored_df.select(
            *passthrough_cols, p_hybrid(self.classes).alias("p_hybrid")
        )

    def save(self, spark: SparkSession, model_dir: str, metadata: dict) -> None:
        """Save a new numbered version under ``model_dir``. The metadata file is written last as the commit marker."""
        version_dir = (
            f"{model_dir}/{len(filesystem.list_directory(spark, model_dir)) + 1:06d}"
        )
        network_to_table(spark, self.network).write.parquet(f"{version_dir}/backbone")
        self.layout.states.table.write.parquet(f"{version_dir}/states")
        self.perceptron.save(f"{version_dir}/perceptron")
        metadata = metadata | {
            "backbone": self.network.name,
            "tabular_columns": [
                *PHOTO_FEATURES,
                "one indicator per row of states, by state_idx",
            ],
            "means": self.layout.means,
            "deviations": self.layout.deviations,
        }
        filesystem.write_text(
            spark,
            f"{version_dir}/{_MODEL_METADATA_FILE}",
            json.dumps(metadata, ensure_ascii=False, indent=2),
        )


def load_fusion_model(spark: SparkSession, model_dir: str) -> FusionModel:
    """Load the latest committed version under ``model_dir``. Raise ``InputError`` if it is missing or invalid."""
    version_dirs = [
        f"{model_dir}/{name}"
        for name in reversed(filesystem.list_directory(spark, model_dir))
    ]
    version_dir = next(
        (
            path
            for path in version_dirs
            if filesystem.exists(spark, f"{path}/{_MODEL_METADATA_FILE}")
        ),
        None,
    )
    if version_dir is None:
        raise InputError(f"there is no fusion model in {model_dir}")
    metadata = json.loads(
        filesystem.read_text(spark, f"{version_dir}/{_MODEL_METADATA_FILE}")
    )
    network = network_from_table(
        spark.read.parquet(f"{version_dir}/backbone"), metadata["backbone"]
    )
    layout = InputLayout(
        metadata["means"],
        metadata["deviations"],
        StateIndicators.of(spark.read.parquet(f"{version_dir}/states")),
    )
    classes = sorted(metadata["class_to_idx"], key=metadata["class_to_idx"].get)
    perceptron = Perceptron.load(f"{version_dir}/perceptron")

    layers = perceptron.getLayers()
    weights = perceptron.weights.toArray()
    n_numeric = network.n_features + len(PHOTO_FEATURES)
    n_weights = sum((a + 1) * b for a, b in pairwise(layers))
    actual_sizes = (
        len(layout.means),
        len(layout.deviations),
        layers[0],
        layers[-1],
        len(weights),
    )
    if (
        actual_sizes != (n_numeric, n_numeric, layout.size, len(classes), n_weights)
        or not np.isfinite(weights).all()
    ):
        raise InputError(
            f"the weights in {version_dir} must be finite and in the shape that its inputs and classes need"
        )
    return FusionModel(network, classes, layout, perceptron)


@dataclass(frozen=True)
class FusionTrainer(ImageClassifierTrainer):
    """Trains MLPs on the samples that have a location and date in ``sheets``.

    Each epoch runs ``steps_per_epoch`` L-BFGS iterations, warm-started from the previous epoch. The MLP does not
    support sample weights, so minority classes are oversampled. Weight decay and label smoothing do not apply.
    """

    sheets: DataFrame
    sheets_name: str = "label_sheets"
    hidden_units: int = 16
    steps_per_epoch: int = 5

    def _inputs(self) -> dict[str, DataFrame]:
        return super()._inputs() | {"sheets": self.sheets}

    def _about(self) -> dict:
        return super()._about() | {"fusion_glob": self.sheets_name, "weight_decay": 0.0}

    def _prepared(self, samples: DataFrame) -> DataFrame:
        return materialize(
            with_tabular_features(super()._prepared(samples), self.sheets)
        )

    def _fit(
        self, samples: DataFrame, folds: Sequence[int], metadata: dict
    ) -> dict[int, RunLog]:
        metadata = metadata | {
            "hidden_units": self.hidden_units,
            "steps_per_epoch": self.steps_per_epoch,
        }
        runs, train_counts = head.open_runs(
            samples, folds, self.settings, self.outputs, metadata
        )
        run_in_parallel(
            self.outputs.spark,
            *[
                partial(self._fit_run, samples, k, runs[k], train_counts[k])
                for k in folds
            ],
        )
        return runs

    def _fit_run(
        self, samples: DataFrame, fold: int, run: RunLog, train_counts: np.ndarray
    ) -> None:
        train_df = samples.filter(~head.validates(fold))
        if not run.epochs:
            run.outputs.table("states").replace(StateIndicators.fit(train_df).table)
            run.add(EpochCheckpoint(0, {}, _fit_scaler(train_df)))
        layout = _load_input_layout(run)
        layers = self._layers(layout)
        eval_df = materialize(
            layout.add_to(samples).select(
                "inputs", "y", head.validates(fold).alias("validates")
            )
        )
        estimator = _build_estimator(layers, self.steps_per_epoch)
        balanced_df = None
        while len(run.epochs) <= self.settings.epochs:
            epoch_num = len(run.epochs)
            prev_state = run.epochs[-1].arrays
            if balanced_df is None or self.settings.aug_preset != head.NO_AUGMENTATION:
                balanced_df = _oversample_classes(
                    self._with_training_features(train_df, epoch_num),
                    layout,
                    train_counts,
                )
            base_model = estimator.fit(
                balanced_df,
                (
                    {estimator.initialWeights: Vectors.dense(prev_state["base"])}
                    if epoch_num > 1
                    else {}
                ),
            )
            weights = {"base": base_model.weights.toArray()}
            decay = self.settings.ema_decay
            weights["ema"] = (
                decay * prev_state.get("ema", weights["base"])
                + (1 - decay) * weights["base"]
            )
            ema_model = _perceptron_from_weights(
                self.outputs.spark, layers, weights["ema"]
            )
            scored_df = _with_outputs(eval_df, base=base_model.copy(), ema=ema_model)
            run.add(
                EpochCheckpoint(
                    epoch_num,
                    _compute_metrics(scored_df, weights, len(self.settings.classes)),
                    weights,
                )
            )

    def _layers(self, layout: InputLayout) -> list[int]:
        return [layout.size, self.hidden_units, len(self.settings.classes)]

    def _model(self, run: RunLog, epoch: EpochCheckpoint) -> FusionModel:
        layout = _load_input_layout(run)
        perceptron = _perceptron_from_weights(
            self.outputs.spark, self._layers(layout), epoch.arrays["ema"]
        )
        return FusionModel(
            self.network, list(self.settings.classes), layout, perceptron
        )

    def _with_logits(
        self, samples: DataFrame, run: RunLog, epoch: EpochCheckpoint
    ) -> DataFrame:
        model = self._model(run, epoch)
        return _with_outputs(model.layout.add_to(samples), logits=model.perceptron)

    def _with_all_passes(
        self, samples: DataFrame, runs: dict[int, RunLog]
    ) -> DataFrame:
        def score_run(fold: int, run: RunLog) -> DataFrame:
            layout = _load_input_layout(run)
            passes = {
                f"{variant}_{epoch.number}": (epoch, variant)
                for epoch in run.epochs[1:]
                for variant in head.VARIANTS
            }
            build_model = partial(
                _perceptron_from_weights, self.outputs.spark, self._layers(layout)
            )
            models = {
                name: build_model(epoch.arrays[variant])
                for name, (epoch, variant) in passes.items()
            }
            scored_df = _with_outputs(
                layout.add_to(samples.filter(col("run_id") == fold)), **models
            )
            rows = [
                (lit(epoch.number), lit(variant), name)
                for name, (epoch, variant) in passes.items()
            ]
            stack_expr = stack(lit(len(rows)), *chain(*rows)).alias(
                "epoch", "model_variant", "logits"
            )
            return scored_df.select(*samples.columns, stack_expr)

        return reduce(
            DataFrame.union, [score_run(fold, run) for fold, run in runs.items()]
        )

    def _save_best(self, run: RunLog, name: str) -> None:
        self._model(run, run.best()).save(
            self.outputs.spark, self.outputs.path(name), self._card(run)
        )


def _fit_scaler(train_df: DataFrame) -> dict[str, np.ndarray]:
    numeric_features = array_to_vector(concat("features", "tabular"))
    means, stds = train_df.agg(
        Summarizer.metrics("mean", "std").summary(numeric_features)
    ).first()[0]
    # Round off floating-point differences due to task aggregation order, which training would otherwise amplify.
    means = means.toArray().round(6)
    stds = stds.toArray().round(6)
    return {"means": means, "deviations": np.where(stds > 0, stds, 1)}


def _load_input_layout(run: RunLog) -> InputLayout:
    scaler_stats = run.epochs[0].arrays
    states = StateIndicators.of(run.outputs.table("states").read())
    return InputLayout(
        scaler_stats["means"].tolist(), scaler_stats["deviations"].tolist(), states
    )


def _oversample_classes(
    train_df: DataFrame, layout: InputLayout, class_counts: np.ndarray
) -> DataFrame:
    """Oversample each class to approximately the size of the majority class."""
    inputs_df = layout.add_to(
        train_df,
        "training_features" if "training_features" in train_df.columns else "features",
    )
    n_copies = get(
        lit((class_counts.max() / np.maximum(class_counts, 1)).tolist()), "y"
    ) + uniform("copies", "path")
    oversampled_df = inputs_df.withColumn(
        "y", explode(array_repeat("y", floor(n_copies).cast("int")))
    )
    return ready_for_passes(
        oversampled_df,
        int(class_counts.max()) * len(class_counts),
        ["path"],
        "inputs",
        "y",
    )


def _build_estimator(
    layers: list[int], max_iter: int
) -> MultilayerPerceptronClassifier:
    column_params = {"featuresCol": "inputs", "labelCol": "y"}
    return MultilayerPerceptronClassifier(
        **column_params, layers=layers, maxIter=max_iter, seed=DEFAULT_SEED
    )


def _perceptron_from_weights(
    spark: SparkSession, layers: list[int], weights: np.ndarray
) -> Perceptron:
    """Build an MLP from weights. MLlib has no constructor, but a zero-iteration fit keeps the initial weights."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), layers[0])).alias("inputs")
    dummy_df = spark.range(0, 1, 1, 1).select(zero_vector, col("id").alias("y"))
    # Copying drops the training summary, which references the session and cannot always be serialized for tasks.
    return (
        _build_estimator(layers, 0)
        .setInitialWeights(Vectors.dense(weights))
        .fit(dummy_df)
        .copy()
    )


def _with_outputs(df: DataFrame, **models: Perceptron) -> DataFrame:
    """Add each model's logits as an array column named after its keyword argument."""
    for name, model in models.items():
        column_params = {
            model.rawPredictionCol: name,
            model.probabilityCol: "",
            model.predictionCol: "",
        }
        df = model.transform(df, column_params)
    return df.withColumns({name: vector_to_array(col(name)) for name in models})


def _compute_metrics(
    scored_df: DataFrame, weights: dict[str, np.ndarray], n_classes: int
) -> dict[str, float]:
    """Evaluate the base and EMA variants on the training and validation splits in a single scan."""
    unpivoted_df = scored_df.unpivot(
        ["validates", "y"], list(head.VARIANTS), "variant", "logits"
    )
    grouped = unpivoted_df.groupBy("validates", "variant", "y", argmax("logits"))
    stats_df = grouped.agg(count("*"), F.sum(cross_entropy("logits", "y")))
    sums = {
        (is_val, variant): np.zeros((2, n_classes, n_classes))
        for is_val in (False, True)
        for variant in head.VARIANTS
    }
    for is_val, variant, y, y_pred, *totals in stats_df.collect():
        sums[is_val, variant][:, y, y_pred] = totals
    confusion, loss = sums[False, "base"]
    metrics = {
        "train_loss": loss.sum() / confusion.sum(),
        "train_acc": 100 * confusion.trace() / confusion.sum(),
    }
    val_stats = {
        variant: (sums[True, variant][1].sum(), sums[True, variant][0])
        for variant in head.VARIANTS
    }
    return metrics | head.validation_metrics(weights, val_stats)
