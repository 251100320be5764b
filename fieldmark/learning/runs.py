"""Persisted state of a training run: its settings and one small checkpoint file per completed epoch."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

import numpy as np

from fieldmark import filesystem
from fieldmark.operators.tracking import MONITOR_METRIC
from fieldmark.sinks.outputs import Outputs
from fieldmark.validation import InputError


@dataclass(frozen=True)
class EpochCheckpoint:
    """An epoch's metrics and the ``arrays`` needed to resume training. Epoch 0 is the untrained state."""

    number: int
    metrics: dict[str, float]
    arrays: dict[str, np.ndarray]


class RunLog:
    """Checkpoint log for one training run. Reopening it restores all previously completed epochs."""

    def __init__(self, outputs: Outputs, settings: dict):
        self.outputs = outputs
        self._spark = outputs.spark
        self._folder = outputs.path("epochs")
        self._record_settings(outputs.path("settings.json"), settings)
        self.started_at = self._record_start(outputs.path("started_at.txt"))
        filenames = [
            name
            for name in filesystem.list_directory(self._spark, self._folder)
            if name.endswith(".json")
        ]
        self.epochs = [self._read_epoch(name) for name in filenames]

    def add(self, epoch: EpochCheckpoint) -> None:
        """Atomically save an epoch's state and metrics. Raise ``ValueError`` on non-finite values."""
        text = json.dumps(asdict(epoch), default=np.ndarray.tolist, allow_nan=False)
        filesystem.write_text(
            self._spark, f"{self._folder}/{epoch.number:06d}.json", text
        )
        self.epochs.append(epoch)

    def best(self) -> EpochCheckpoint:
        """Return the earliest epoch with the highest monitored metric, or the last epoch if none was validated."""
        validated_epochs = [
            epoch for epoch in self.epochs[1:] if MONITOR_METRIC in epoch.metrics
        ]
        return max(
            validated_epochs,
            key=lambda epoch: epoch.metrics[MONITOR_METRIC],
            default=self.epochs[-1],
        )

    def _record_start(self, path: str) -> datetime:
        if not filesystem.exists(self._spark, path):
            filesystem.write_text(
                self._spark, path, datetime.now(timezone.utc).isoformat()
            )
        return datetime.fromisoformat(filesystem.read_text(self._spark, path)).replace(
            tzinfo=None
        )

    def _record_settings(self, path: str, settings: dict) -> None:
        text = json.dumps(settings, ensure_ascii=False, indent=2, sort_keys=True)
        if not filesystem.exists(self._spark, path):
            filesystem.write_text(self._spark, path, text)
        elif filesystem.read_text(self._spark, path) != text:
            raise InputError(
                f"cannot resume: the settings or class counts differ from those in {path}"
            )

    def _read_epoch(self, filename: str) -> EpochCheckpoint:
        checkpoint = json.loads(
            filesystem.read_text(self._spark, f"{self._folder}/{filename}")
        )
        arrays = {key: np.array(values) for key, values in checkpoint["arrays"].items()}
        return EpochCheckpoint(checkpoint["number"], checkpoint["metrics"], arrays)
