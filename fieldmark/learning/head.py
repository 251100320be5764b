"""Epoch-based training of a class-balanced softmax head on backbone features.

Each epoch is a single scan. Tasks compute partial sums of losses, gradients and confusion counts, which Spark then
aggregates; their size depends on the model, not on the data. Updates are preconditioned with a fixed Hessian bound,
so there is no learning rate to tune, and the result does not depend on partitioning. All cross-validation folds
share each scan.

MLlib's logistic regression is not used because it cannot resume training or expose weights between iterations.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, posexplode

from fieldmark.functions.labels import CLASSES, HYBRID
from fieldmark.functions.vectors import affine_transform
from fieldmark.kernels.softmax import (
    compute_hessian_bound,
    compute_training_stats,
    compute_validation_stats,
)
from fieldmark.learning.runs import EpochCheckpoint, RunLog
from fieldmark.sinks.outputs import Outputs
from fieldmark.validation import InputError

# Model variants: the base weights and their exponential moving average (EMA) across epochs.
VARIANTS = ("base", "ema")

NO_AUGMENTATION = "none"

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration for an image classifier.

    Training stops after ``epochs``, or earlier once the training loss changes by less than ``tolerance``.
    ``smoothing`` is the label smoothing factor. When ``aug_preset`` is light or strong, every epoch decodes the
    images again and trains on new random augmentations. ``pos_class`` is the positive class for the logged AUROC
    and thresholds.
    """

    classes: tuple[str, ...] = CLASSES
    pos_class: str = HYBRID
    epochs: int = 30
    tolerance: float = 1e-5
    weight_decay: float = 1e-3
    smoothing: float = 0.1
    ema_decay: float = 0.5
    aug_preset: str = NO_AUGMENTATION

    def __post_init__(self):
        if self.epochs < 1:
            raise InputError(f"training needs at least one epoch, got {self.epochs}")


def train(
    samples: DataFrame,
    folds: Sequence[int],
    settings: TrainingSettings,
    outputs: Outputs,
    metadata: dict,
    augment: Callable[[DataFrame, int], DataFrame] | None = None,
) -> dict[int, RunLog]:
    """Train or resume one run per fold on samples with ``features``, class index ``y`` and ``validates_in``.

    A sample is held out in the folds listed in ``validates_in`` and used for training in all others. ``metadata``
    is saved with the settings. ``augment`` takes the samples and an epoch number and may add that epoch's
    ``training_features``.
    """
    runs, train_counts = open_runs(samples, folds, settings, outputs, metadata)
    while active_runs := {
        fold: run
        for fold, run in runs.items()
        if not _should_stop(run.epochs, settings)
    }:
        epoch_num = min(len(run.epochs) for run in active_runs.values())
        tasks = [
            _EpochTask(
                fold,
                _compute_next_weights(run.epochs, settings),
                train_counts[fold],
                settings.smoothing,
            )
            for fold, run in active_runs.items()
            if len(run.epochs) == epoch_num
        ]
        sums = _summed(augment(samples, epoch_num) if augment else samples, tasks)
        for task in tasks:
            runs[task.fold].add(task.finished_epoch(epoch_num, sums[task.fold]))
    return runs


def open_runs(
    samples: DataFrame,
    folds: Sequence[int],
    settings: TrainingSettings,
    outputs: Outputs,
    metadata: dict,
) -> tuple[dict[int, RunLog], dict[int, np.ndarray]]:
    """Record each fold's settings and class counts. Return the run logs and training class counts, keyed by fold."""
    count_rows = samples.groupBy("validates_in", "y").count().collect()
    # Exclude epochs from the settings that must match on resume, so that a finished run can be extended.
    shared_settings = {
        name: value for name, value in asdict(settings).items() if name != "epochs"
    } | metadata
    runs, train_counts = {}, {}
    for fold in folds:
        split_counts = np.zeros((2, len(settings.classes)), int)
        for val_folds, y, count in count_rows:
            split_counts[int(fold in val_folds), y] += count
        if not split_counts[0].any():
            raise InputError("there is no training sample")
        class_counts = [
            dict(zip(settings.classes, counts)) for counts in split_counts.tolist()
        ]
        run_settings = shared_settings | {
            "train_counts": class_counts[0],
            "val_counts": class_counts[1],
            "fold": fold,
        }
        runs[fold], train_counts[fold] = (
            RunLog(outputs.part(f"run_{fold}"), run_settings),
            split_counts[0],
        )
    return runs, train_counts


def validates(fold: int) -> Column:
    """Return a boolean column that is true for samples in the validation set of ``fold``."""
    return array_contains("validates_in", fold)


def validation_metrics(
    weights: Arrays, val_stats: dict[str, tuple[float, np.ndarray]]
) -> dict[str, float]:
    """Compute an epoch's metrics from each variant's total validation loss and confusion matrix."""
    metrics = {"ema_param_gap_l1_mean": np.abs(weights["base"] - weights["ema"]).mean()}
    for variant, prefix in zip(VARIANTS, ("", "ema_")):
        loss, confusion = val_stats[variant]
        if confusion.any():
            # Use exact fractions so that tied scores compare equal and the earliest epoch is selected.
            recalls = [
                Fraction(int(row[y]), int(row.sum()))
                for y, row in enumerate(confusion)
                if row.any()
            ]
            metrics[f"{prefix}val_loss"] = loss / confusion.sum()
            metrics[f"{prefix}val_acc"] = 100 * confusion.trace() / confusion.sum()
            metrics[f"bal_acc_{variant}"] = float(sum(recalls) / len(recalls))
            metrics |= {
                f"cm_{variant}_{y}_{y_pred}": float(n)
                for (y, y_pred), n in np.ndenumerate(confusion)
            }
    return metrics


def logits(weights: np.ndarray) -> Column:
    """Compute logits from the ``features`` column. The last column of ``weights`` is the bias."""
    return affine_transform(
        "features", weights[:, :-1].tolist(), weights[:, -1].tolist()
    )


@dataclass(frozen=True)
class _EpochTask:
    """The computation for one epoch of one run. In epoch 0, ``weights`` is empty and treated as all zeros."""

    fold: int
    weights: Arrays
    train_sizes: np.ndarray
    smoothing: float

    def batch_sums(
        self,
        inputs: np.ndarray,
        training_inputs: np.ndarray,
        y: np.ndarray,
        folds: pa.ListArray,
    ) -> Arrays:
        """Compute training and validation sums for one batch. ``folds`` lists each sample's validation folds."""
        val_mask = np.zeros(len(y), bool)
        val_mask[
            pc.list_parent_indices(folds)
            .filter(pc.equal(folds.flatten(), self.fold))
            .to_numpy()
        ] = True
        train_batch = training_inputs[~val_mask], y[~val_mask]
        class_weights = 1 / (
            np.count_nonzero(self.train_sizes) * np.maximum(self.train_sizes, 1)
        )
        zero_weights = np.zeros((len(self.train_sizes), inputs.shape[1]))
        sums = compute_training_stats(
            *train_batch,
            self.weights.get("base", zero_weights),
            class_weights,
            self.smoothing,
        )
        if not self.weights:
            sums["curvature"] = compute_hessian_bound(*train_batch, class_weights)
        for variant, weights in self.weights.items():
            loss, confusion = compute_validation_stats(
                inputs[val_mask], y[val_mask], weights
            )
            sums |= {f"{variant}_loss": loss, f"{variant}_cells": confusion}
        return sums

    def finished_epoch(self, epoch_num: int, sums: Arrays) -> EpochCheckpoint:
        """Build the epoch's checkpoint (metrics and optimizer state) from the flattened sums over all batches."""
        n_classes = len(self.train_sizes)
        gradient = sums["gradient"].reshape(n_classes, -1)
        metrics = {
            "train_loss": sums["loss"].item(),
            "train_acc": 100 * sums["hits"].item() / self.train_sizes.sum(),
        }
        if not self.weights:
            zero_weights = dict.fromkeys(VARIANTS, np.zeros_like(gradient))
            hessian_bound = sums["curvature"].reshape(gradient.shape[1], -1)
            return EpochCheckpoint(
                epoch_num,
                metrics,
                zero_weights | {"gradient": gradient, "curvature": hessian_bound},
            )
        val_stats = {
            variant: (
                sums[f"{variant}_loss"].item(),
                sums[f"{variant}_cells"].reshape(n_classes, n_classes),
            )
            for variant in VARIANTS
        }
        metrics |= validation_metrics(self.weights, val_stats)
        return EpochCheckpoint(
            epoch_num, metrics, self.weights | {"gradient": gradient}
        )


def _should_stop(epochs: list[EpochCheckpoint], settings: TrainingSettings) -> bool:
    losses = [epoch.metrics["train_loss"] for epoch in epochs]
    return len(losses) > settings.epochs or (
        len(losses) > 1 and abs(losses[-2] - losses[-1]) < settings.tolerance
    )


def _compute_next_weights(
    epochs: list[EpochCheckpoint], settings: TrainingSettings
) -> Arrays:
    if not epochs:
        return {}
    prev_state = epochs[-1].arrays
    hessian_bound = epochs[0].arrays["curvature"]
    decay = np.append(np.full(len(hessian_bound) - 1, settings.weight_decay), 0)
    gradient = prev_state["gradient"] + decay * prev_state["base"]
    base = (
        prev_state["base"]
        - np.linalg.lstsq(hessian_bound + np.diag(decay), gradient.T)[0].T
    )
    return {
        "base": base,
        "ema": settings.ema_decay * prev_state["ema"] + (1 - settings.ema_decay) * base,
    }


def _with_bias_input(features: pa.ListArray) -> np.ndarray:
    return np.column_stack(
        [
            features.flatten().to_numpy().reshape(len(features), -1),
            np.ones(len(features)),
        ]
    )


def _summed(samples: DataFrame, tasks: Sequence[_EpochTask]) -> dict[int, Arrays]:
    """Aggregate each epoch task's ``batch_sums`` over all samples into flat arrays keyed by fold and name."""
    train_col = (
        "training_features" if "training_features" in samples.columns else "features"
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in filter(len, batches):
            inputs = [_with_bias_input(batch[name]) for name in ("features", train_col)]
            for task in tasks:
                for name, values in task.batch_sums(
                    *inputs, batch["y"].to_numpy(), batch["validates_in"]
                ).items():
                    totals[task.fold, name] += np.ravel(values)
        for (fold, name), values in totals.items():
            yield pa.record_batch({"fold": [fold], "name": [name], "sums": [values]})

    sums_df = (
        samples.select("y", "validates_in", *sorted({"features", train_col}))
        .mapInArrow(aggregate_partition, "fold bigint, name string, sums array<double>")
        .select("fold", "name", posexplode("sums").alias("index", "value"))
        .groupBy("fold", "name", "index")
        .sum("value")
    )
    sums_pdf = sums_df.toArrow().sort_by("index").to_pandas()
    sums = {task.fold: {} for task in tasks}
    for (fold, name), values in sums_pdf.groupby(["fold", "name"])["sum(value)"]:
        sums[fold][name] = values.to_numpy()
    return sums
