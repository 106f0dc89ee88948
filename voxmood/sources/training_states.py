"""Checkpoint storage for training runs."""

import hashlib
import io
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from voxmood.functions.descent import TrainingState
from voxmood.sources.files import FileSequence


class TrainingStateStore:
    """Stores one run's checkpoints in a folder. ``identity`` identifies its data and settings."""

    def __init__(self, spark: SparkSession, folder: str, identity: str):
        self._files = FileSequence(spark, folder, "npz")
        self._last = self._files.last_number()
        self._identity = hashlib.sha256(identity.encode()).hexdigest()

    def save(self, state: TrainingState) -> None:
        buffer = io.BytesIO()
        values = {field.name: getattr(state, field.name) for field in fields(state)}
        np.savez(buffer, identity=self._identity, **values)
        self._files.create(self._last + 1, buffer.getvalue())
        self._last += 1

    def load(self) -> TrainingState:
        """Load the latest checkpoint, or return an untrained state if there is none."""
        if not self._last:
            return TrainingState()
        checkpoint = dict(np.load(io.BytesIO(self._files.read(self._last))))
        if checkpoint.pop("identity") != self._identity:
            raise ValueError("the saved state belongs to other examples or settings")
        vectors = checkpoint.pop("vectors")
        losses = tuple(checkpoint.pop("losses").tolist())
        scalars = {name: value.item() for name, value in checkpoint.items()}
        return TrainingState(vectors, losses, **scalars)
