"""Jobs that train the emotion classifier, log the run and register the model.

Registration is each job's last step, so an interrupted job registers no model. A restart with the
same ``job_id`` logs to the same run, and skips training if the model is already registered.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from voxmood.functions.network import FINAL_NETWORK, Classifier, NetworkSettings
from voxmood.functions.times import timestamp_literal, utc_now
from voxmood.operators import metrics, tuning, validation
from voxmood.operators.sampling import (
    class_distribution,
    select_split,
    train_test_split,
)
from voxmood.operators.scoring import evaluate_stored_models, predict
from voxmood.operators.search_space import ROUTINE_GRID, Grid, grid_size
from voxmood.operators.training import Sharding, fit_mlp
from voxmood.operators.validation import Holdout
from voxmood.session import run_concurrently
from voxmood.sources.scratch import materialize
from voxmood.stores.catalog import Entry, job_tags
from voxmood.stores.model_registry import RegisteredModel, stable_id
from voxmood.stores.workspace import Workspace

EXPERIMENT_TAGS = {"pii": False, "dataset": "speech-emotion", "type": "classifier"}


@dataclass(frozen=True)
class Run:
    """One run of a training job in the tracking store."""

    workspace: Workspace
    experiment: str
    job_id: str
    started_at: datetime = field(default_factory=utc_now)

    @classmethod
    def start(
        cls, workspace: Workspace, experiment: str, job_id: str | None = None
    ) -> "Run":
        return cls(workspace, experiment, job_id or uuid.uuid4().hex)

    @property
    def run_id(self) -> int:
        return stable_id(self.experiment, self.job_id)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame as a run artifact and return the stored copy."""
        artifact = self.workspace.tracking.artifact(self.run_id, name)
        artifact.replace(df)
        return artifact.read()

    def log(
        self, params: Mapping[str, Any], metric_values: Mapping[str, float]
    ) -> None:
        self.workspace.tracking.log_run(
            self.experiment,
            self.run_id,
            self.started_at,
            params,
            metric_values,
            EXPERIMENT_TAGS,
        )

    def register(
        self, model: Classifier, name: str, features: Sequence[str], **tags
    ) -> Entry:
        """Register the model as the next version of ``name``, tagged with this run's ID."""
        tags |= {"run_id": self.run_id, **job_tags(self.job_id)}
        return self.workspace.models.register_model(
            model, name, tags=tags, features=features
        )


def _compute_test_confusion_counts(holdout: Holdout, model: Classifier) -> DataFrame:
    return metrics.confusion_counts(
        predict(holdout.test, model), ["split"], "prediction"
    )


def _compute_scores(cells: DataFrame) -> dict[str, float]:
    scores = metrics.macro_scores(cells).first()
    macro_scores = {
        name: scores[f"macro_{name}"] for name in ("f1", "precision", "recall")
    }
    return {"accuracy": scores.accuracy, **macro_scores}


def _fit_and_evaluate(
    run: Run, holdout: Holdout, settings: NetworkSettings
) -> tuple[Classifier, dict]:
    model = fit_mlp(holdout.train, settings)
    confusion_counts = _compute_test_confusion_counts(holdout, model)
    matrix = run.store(
        "confusion_matrix", metrics.confusion_matrix(confusion_counts, ["split"])
    )
    run.store("confusion_normalized", metrics.confusion_normalized(matrix, ["split"]))
    return model, _compute_scores(matrix)


def record_cross_validation(
    run: Run, holdout: Holdout, settings: NetworkSettings, fold_count: int
) -> tuple[DataFrame, dict[str, float]]:
    """Cross-validate on the training set and save the per-fold accuracies and their summary.

    Returns the out-of-fold predictions with their ``fold_accuracy``, and the mean and standard
    deviation of the accuracies.
    """
    predictions = validation.cross_validate(holdout.train, settings, fold_count)
    predictions = run.store("fold_predictions", predictions)
    fold_accuracies = run.store(
        "fold_accuracies", validation.fold_accuracies(predictions)
    )
    summary = run.store(
        "fold_summary", metrics.fold_summary(fold_accuracies, "fold_accuracy")
    )
    return (
        predictions.join(fold_accuracies, "fold"),
        summary.drop("fold_count").first().asDict(),
    )


def _record_learning_curve(
    run: Run, holdout: Holdout, settings: NetworkSettings, fold_count: int
) -> None:
    curve = validation.learning_curve(holdout.train, settings, fold_count)
    points = curve.unpivot(["train_size", "fold"], None, "metric", "metric_value")
    run.store("learning_curve", curve)
    run.store("curve_bands", metrics.curve_bands(points))


def train_and_register(
    examples: DataFrame,
    workspace: Workspace,
    experiment: str,
    model_name: str,
    grid: Grid = ROUTINE_GRID,
    fold_count: int | None = None,
    job_id: str | None = None,
    sharding: Sharding = Sharding(),
    features: Sequence[str] = (),
) -> Entry:
    """Run the full training job: compare scalers, tune, fit, evaluate, log and register.

    The class distribution, scaler comparison, search results, fold accuracies, learning curve and
    confusion matrices are saved as run artifacts. The registered model is fitted on the full
    training set, and the logged test scores come from that same model. Its entry is tagged with
    the ``run_id``, and ``features`` is stored with it to record feature lineage.
    """
    if existing_entry := workspace.catalog.registered_by(job_id, "model", model_name):
        return existing_entry
    run = Run.start(workspace, experiment, job_id)
    holdout = Holdout.of(examples, sharding=sharding)
    fold_count = fold_count or holdout.fold_count()

    search_results, *_ = run_concurrently(
        workspace.spark,
        lambda: run.store("grid_search", tuning.grid_search(holdout.train, grid)),
        lambda: run.store("scaler_comparison", validation.compare_scalers(holdout)),
        lambda: run.store("class_distribution", class_distribution(holdout.examples)),
    )
    best_result = search_results.where("is_best").first()
    settings = tuning.settings_for({name: best_result[name] for name in grid})
    (model, test_scores), (_, fold_scores), _ = run_concurrently(
        workspace.spark,
        lambda: _fit_and_evaluate(run, holdout, settings),
        lambda: record_cross_validation(run, holdout, settings, fold_count),
        lambda: _record_learning_curve(run, holdout, settings, fold_count),
    )

    params = {f"grid_search_{name}": best_result[name] for name in grid} | {
        "kfold_n_splits": fold_count
    }
    search_scores = {
        "best_cross_val_score": best_result.mean_score,
        "num_params_tested": grid_size(grid),
        "mean_fit_time": best_result.mean_fit_time,
    }
    run.log(params | vars(sharding), search_scores | test_scores | fold_scores)
    return run.register(model, model_name, features)


def fit_and_register(
    holdout: Holdout,
    workspace: Workspace,
    experiment: str,
    model_name: str,
    settings: NetworkSettings = FINAL_NETWORK,
    job_id: str | None = None,
    features: Sequence[str] = (),
) -> Entry:
    """Train with fixed hyperparameters, log the test scores and register the model."""
    if existing_entry := workspace.catalog.registered_by(job_id, "model", model_name):
        return existing_entry
    run = Run.start(workspace, experiment, job_id)
    model, test_scores = _fit_and_evaluate(run, holdout, settings)
    run.log(vars(settings) | vars(holdout.train.sharding), test_scores)
    return run.register(model, model_name, features)


def retrain_and_stage(
    holdout: Holdout,
    workspace: Workspace,
    experiment: str,
    model_name: str,
    endpoint: str,
    green_percent: int = 10,
    settings: NetworkSettings = FINAL_NETWORK,
    job_id: str | None = None,
    features: Sequence[str] = (),
) -> tuple[RegisteredModel, RegisteredModel]:
    """Retrain and stage a blue-green deployment on ``endpoint``, with the new version as green.

    Blue is the endpoint's current stable model, so a previous green that has not reached 100% of
    traffic is replaced, not promoted. For a new endpoint, blue is the latest registered version.
    Both models' accuracy on the same test set is logged to inform the next traffic shift.
    Returns the blue and green models as loaded from the registry.
    """
    entry = workspace.catalog.registered_by(job_id, "model", model_name)
    if entry:
        blue = workspace.models.load_by_id(int(entry.tags["blue_model_id"]))
    else:
        run = Run.start(workspace, experiment, job_id)
        if (stable_model_id := workspace.deployments.trusted_model(endpoint)) is None:
            blue = workspace.models.load(model_name)
        else:
            blue = workspace.models.load_by_id(stable_model_id)
        model = fit_mlp(holdout.train, settings)
        accuracies = {
            f"{deployment}_accuracy": metrics.accuracy(
                _compute_test_confusion_counts(holdout, classifier)
            )
            .first()
            .accuracy
            for deployment, classifier in {
                "blue": blue.classifier,
                "green": model,
            }.items()
        }
        params = (
            vars(settings)
            | vars(holdout.train.sharding)
            | {"blue_version": blue.version}
        )
        run.log(params, accuracies)
        entry = run.register(model, model_name, features, blue_model_id=blue.model_id)
    green = workspace.models.load(model_name, entry.version)
    workspace.deployments.set_traffic(
        endpoint,
        {
            "blue": (blue.model_id, 100 - green_percent),
            "green": (green.model_id, green_percent),
        },
    )
    return blue, green


def advance_rollouts(
    examples: DataFrame, workspace: Workspace, step: int = 20
) -> DataFrame:
    """Advance each green deployment by ``step`` percentage points or roll it back.

    The new traffic percentages are persisted. Only deployed models are evaluated, and only on the
    20% test split held out by the training jobs, so overfitting gives a green model no advantage.
    Returns each deployment with its test ``accuracy`` and its ``next_percent``.
    """
    test_df = select_split(train_test_split(materialize(examples)), "test")
    deployed_models = workspace.models.models().join(
        workspace.deployments.read(), "model_id", "left_semi"
    )
    scores = materialize(evaluate_stored_models(test_df, deployed_models))
    return workspace.deployments.shift(scores, step)


def run_logged_sweep(
    run: Run, holdout: Holdout, trials: DataFrame, epochs: int
) -> DataFrame:
    """Run a sweep with early stopping, and log each trial as a run with its metric history."""
    trial_results = tuning.sweep_with_early_stopping(holdout, trials, epochs)
    now = timestamp_literal(utc_now())
    sweep_id = lit(run.run_id).cast("bigint")
    run_id = shiftrightunsigned(xxhash64(sweep_id, "trial"), 1).alias("run_id")
    params = (
        struct(lit(name).alias("name"), col(name).cast("string").alias("value"))
        for name in trials.columns
    )
    runs = trial_results.select(
        run_id,
        lit(run.experiment).alias("experiment"),
        sweep_id.alias("sweep_id"),
        lit("listed").alias("sweep_kind"),
        when(col("stopped_at").isNull(), "FINISHED")
        .otherwise("KILLED")
        .alias("status"),
        timestamp_literal(run.started_at).alias("started_at"),
        now.alias("ended_at"),
        array(*params).alias("params"),
    )
    metric_history = trial_results.select(run_id, posexplode("precisions")).select(
        "run_id",
        lit("precision").alias("metric"),
        (col("pos") + 1).alias("step"),
        lit(None).cast("bigint").alias("train_size"),
        col("col").alias("metric_value"),
        now.alias("logged_at"),
    )
    run.workspace.tracking.load(runs, metric_history, EXPERIMENT_TAGS)
    return trial_results
