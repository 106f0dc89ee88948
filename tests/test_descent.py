import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from voxmood.functions.network import NetworkSettings

INPUTS = np.random.default_rng(0).normal(size=(9, 4))
LABELS = np.arange(9) % 3
TARGETS = np.eye(3)[:, LABELS]


def is_subnormal(values):
    return (values != 0) & (np.abs(values) < np.finfo(np.float32).tiny)


def test_effective_settings_ignore_options_unused_by_solver():
    adam = NetworkSettings()
    sgd = NetworkSettings(solver="sgd")
    assert replace(adam, schedule="adaptive").effective() == adam
    assert replace(sgd, epsilon=1e-4).effective() == sgd
    assert replace(sgd, schedule="adaptive").effective() != sgd
    with pytest.raises(ValueError, match="activation"):
        NetworkSettings(activation="step")
