"""Command-line interface with one subcommand per job, for shells, schedulers and spark-submit."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from voxmood.functions.network import FINAL_NETWORK
from voxmood.functions.times import TimeWindow
from voxmood.operators.corpus import validate_corpus
from voxmood.operators.drift import compute_feature_drift
from voxmood.operators.search_space import FULL_GRID, ROUTINE_GRID
from voxmood.operators.training import Sharding, TrainingRows
from voxmood.operators.validation import Holdout, loss_curve
from voxmood.plans import (
    end_to_end,
    feature_list,
    feature_set,
    feature_table,
    inference,
    training,
)
from voxmood.session import build_session
from voxmood.sources import scratch
from voxmood.sources.audio_folder import scan_audio
from voxmood.sources.tables import SCHEMAS, stream_parquet, save_and_reload_table
from voxmood.stores.catalog import LATEST, Entry
from voxmood.stores.workspace import Names, Workspace
from voxmood.streaming.accuracy import track_served_accuracy
from voxmood.streaming.scoring import serve_continuously

Options = argparse.Namespace

_DEFAULT_NAMES = Names()


def _load_recordings(workspace: Workspace, options: Options) -> DataFrame:
    if options.audio:
        manifest = (
            workspace.spark.read.parquet(options.manifest) if options.manifest else None
        )
        return scan_audio(workspace.spark, options.audio, manifest)
    return workspace.catalog.read_version(options.corpus)


def _codes(workspace: Workspace, options: Options) -> list[DataFrame]:
    return [
        workspace.spark.read.parquet(path)
        for path in (options.speakers, options.sentences)
    ]


def _load_examples(workspace: Workspace, options: Options) -> DataFrame:
    return feature_set.load_registered_examples(
        workspace.features, options.feature_set, options.version
    )


def _registered(entry: Entry) -> str:
    return f"{entry.kind} {entry.name} {entry.version}: {entry.path}"


def register_corpus(workspace: Workspace, options: Options) -> str:
    """Ingest a folder of recordings as the next version of the corpus."""
    recordings = _load_recordings(workspace, options)
    entry = feature_table.register_audio_corpus(
        recordings, workspace.catalog, options.corpus
    )
    return _registered(entry)


def validate(workspace: Workspace, options: Options) -> str:
    """Validate recordings for feature extraction and write all rejection reasons."""
    rejections = validate_corpus(
        _load_recordings(workspace, options), *_codes(workspace, options)
    )
    return f"{save_and_reload_table(rejections, options.output).count()} reasons: {options.output}"


def extract(workspace: Workspace, options: Options) -> str:
    """Extract audio features and publish them as the next version of the feature table."""
    entry = feature_table.publish_feature_table(
        _load_recordings(workspace, options),
        *_codes(workspace, options),
        workspace.catalog,
        options.feature_table,
        options.job_id,
    )
    return _registered(entry)


def register_features(workspace: Workspace, options: Options) -> str:
    """Register a version of the feature table as a feature set."""
    table_entry = workspace.catalog.resolve(
        "data", options.feature_table, options.version
    )
    entries = feature_set.register_feature_table(
        workspace.spark, table_entry.path, workspace.root, options.feature_set
    )
    return "\n".join(map(_registered, entries))


def register_audio_features(workspace: Workspace, options: Options) -> str:
    """Register a feature set that extracts its features from a version of the corpus."""
    corpus_entry = workspace.catalog.resolve("data", options.corpus, options.version)
    entries = feature_set.register_audio_feature_set(
        workspace, corpus_entry.path, options.feature_set
    )
    return "\n".join(map(_registered, entries))


def discover(workspace: Workspace, options: Options) -> str:
    """Search feature sets by name, description, features or tags, and write the matches."""
    matches = save_and_reload_table(
        workspace.features.discover(options.terms), options.output
    )
    return f"{matches.count()} matches: {options.output}"


def materialize(workspace: Workspace, options: Options) -> str:
    """Materialise a time window of a feature set into an offline store."""
    window = TimeWindow(options.start, options.end)
    feature_set_key = (options.feature_set, options.version)
    feature_set.materialize_feature_set(
        workspace, *feature_set_key, window, options.output
    )
    return f"{window.to_text()}: {options.output}"


def train(workspace: Workspace, options: Options) -> str:
    """Tune, fit and evaluate a classifier on a feature set, log the run and register the model."""
    entry = training.train_and_register(
        _load_examples(workspace, options),
        workspace,
        options.experiment,
        options.model,
        FULL_GRID if options.full_grid else ROUTINE_GRID,
        options.folds,
        options.job_id,
        Sharding(options.shards),
        workspace.features.feature_list(options.feature_set, options.version),
    )
    return _registered(entry)


def train_listed(workspace: Workspace, options: Options) -> str:
    """Fit a classifier on observations using a feature list, and register it with that list."""
    observations = workspace.spark.read.parquet(options.observations)
    entry, _ = feature_list.train(
        observations,
        options.features,
        workspace,
        options.model,
        sharding=Sharding(options.shards),
    )
    return _registered(entry)


def record_loss(workspace: Workspace, options: Options) -> str:
    """Write the training loss per epoch. Rerun with the same state folder to resume."""
    examples = scratch.materialize(_load_examples(workspace, options))
    training_rows = TrainingRows.of(examples, Sharding(options.shards))
    curve = save_and_reload_table(
        loss_curve(training_rows, FINAL_NETWORK, options.state), options.output
    )
    return f"{curve.count()} epochs: {options.output}"


def audio_to_model(workspace: Workspace, options: Options) -> str:
    """Extract features, register the feature set and fit a model in one restartable run."""
    asset_names = Names(
        **{name: vars(options)[name] for name in Names._fields if name in options}
    )
    recordings = _load_recordings(workspace, options)
    lookup_tables = _codes(workspace, options)
    sharding = Sharding(options.shards)
    end_to_end.audio_to_model(
        recordings,
        *lookup_tables,
        workspace,
        options.job_id,
        asset_names,
        sharding=sharding,
    )
    return _registered(workspace.catalog.resolve("model", options.model))


def deploy(workspace: Workspace, options: Options) -> str:
    """Route all of an endpoint's traffic to one model version as its blue deployment."""
    model = workspace.models.load(options.model, options.version)
    workspace.deployments.set_traffic(options.endpoint, {"blue": (model.model_id, 100)})
    return f"{options.endpoint}: blue is {model.name} {model.version}"


def stage(workspace: Workspace, options: Options) -> str:
    """Retrain, and stage the new version as a green deployment with a share of the traffic."""
    blue, green = training.retrain_and_stage(
        Holdout.of(
            _load_examples(workspace, options), sharding=Sharding(options.shards)
        ),
        workspace,
        options.experiment,
        options.model,
        options.endpoint,
        options.green_percent,
        job_id=options.job_id,
        features=workspace.features.feature_list(options.feature_set, options.version),
    )
    return f"{options.endpoint}: blue is version {blue.version}, green is version {green.version}"


def advance(workspace: Workspace, options: Options) -> str:
    """Ramp up green deployments that perform as well as blue on holdout data; roll back the rest."""
    rollouts = training.advance_rollouts(
        _load_examples(workspace, options), workspace, options.step
    )
    traffic_changes = rollouts.where("next_percent != traffic_percent")
    return f"{traffic_changes.select('endpoint').distinct().count()} endpoints changed"


def score_observations(workspace: Workspace, options: Options) -> str:
    """Score observations with a model, retrieving the features in its stored feature list."""
    observations = workspace.spark.read.parquet(options.observations)
    model = workspace.models.load(options.model, options.version)
    predictions = feature_list.score(
        observations, model, workspace.features, options.output
    )
    return f"{predictions.count()} answers: {options.output}"


def score(workspace: Workspace, options: Options) -> str:
    """Score a table of JSON requests with the latest version of a model."""
    requests = workspace.spark.read.parquet(options.requests)
    models = workspace.models.models()
    responses = inference.score_logged_requests(
        requests, models, options.model, options.output
    )
    return f"{responses.count()} answers: {options.output}"


def classify(workspace: Workspace, options: Options) -> str:
    """Classify recordings with the latest version of a model."""
    recordings = _load_recordings(workspace, options)
    models = workspace.models.models()
    predictions = inference.classify_recordings(
        recordings, models, options.model, options.output
    )
    return f"{predictions.count()} recordings: {options.output}"


def serve(workspace: Workspace, options: Options) -> str:
    """Route and score requests streamed from a folder, with exactly-once processing."""
    requests = stream_parquet(
        workspace.spark, options.requests, SCHEMAS["scoring_requests"]
    )
    deployments = workspace.deployments.read()
    models = workspace.models.models()
    job = serve_continuously(
        requests, deployments, models, options.output, options.every
    )
    return f"{job.result().count()} answers: {options.output}/table"


def watch_accuracy(workspace: Workspace, options: Options) -> str:
    """Update each deployment's weekly accuracy from the request and label streams."""
    requests = stream_parquet(
        workspace.spark, options.requests, SCHEMAS["scoring_requests"]
    )
    labels = stream_parquet(workspace.spark, options.labels, SCHEMAS["request_labels"])
    serving_tables = workspace.deployments.read(), workspace.models.models()
    job = track_served_accuracy(
        requests, labels, *serving_tables, options.output, options.every
    )
    return f"{job.result().count()} weekly figures: {options.output}/table"


def report_drift(workspace: Workspace, options: Options) -> str:
    """Write a feature drift report comparing scoring requests with a baseline feature set."""
    requests = workspace.spark.read.parquet(options.requests)
    report = compute_feature_drift(
        requests, scratch.materialize(_load_examples(workspace, options))
    )
    drifted = save_and_reload_table(report, options.output).where("drifted")
    return f"{drifted.count()} drifted: {options.output}"


_OPTIONS = {
    "audio": {
        "help": "a flat folder of WAV files; without it, the newest version of the corpus"
    },
    "manifest": {
        "help": "a Parquet table of the filepaths in --audio, to spare listing them"
    },
    "speakers": {"required": True, "help": "a Parquet table with speaker_id"},
    "sentences": {"required": True, "help": "a Parquet table with sentence_id"},
    "requests": {"required": True, "help": "Parquet files of scoring requests"},
    "labels": {
        "required": True,
        "help": "Parquet files of listeners' labels for requests",
    },
    "observations": {"required": True, "help": "Parquet files of observations"},
    "features": {
        "required": True,
        "nargs": "+",
        "help": "each as feature_set:version:feature",
    },
    "terms": {"required": True, "nargs": "+", "help": "the texts to search for"},
    "state": {
        "required": True,
        "help": "the folder that keeps the progress of training",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "corpus": {"default": _DEFAULT_NAMES.corpus, "help": "the name of the corpus"},
    "feature-table": {
        "default": _DEFAULT_NAMES.feature_table,
        "help": "the name of the feature table",
    },
    "feature-set": {
        "default": _DEFAULT_NAMES.feature_set,
        "help": "the name of the feature set",
    },
    "experiment": {
        "default": _DEFAULT_NAMES.experiment,
        "help": "the name of the experiment",
    },
    "model": {"default": _DEFAULT_NAMES.model, "help": "the name of the model"},
    "endpoint": {
        "default": _DEFAULT_NAMES.endpoint,
        "help": "the name of the endpoint",
    },
    "version": {"default": LATEST, "help": "the version to use"},
    "job-id": {"help": "a restart with the same id skips what is already registered"},
    "start": {"type": datetime.fromisoformat, "help": "the first time of the window"},
    "end": {"type": datetime.fromisoformat, "help": "the first time after the window"},
    "full-grid": {"action": "store_true", "help": "search all 216 settings"},
    "folds": {
        "type": int,
        "help": "the number of folds; without it, set by the rarest emotion",
    },
    "shards": {
        "type": int,
        "default": Sharding.shards,
        "help": "the tasks that share each fit",
    },
    "step": {
        "type": int,
        "default": 20,
        "help": "the points of traffic that a good green gains",
    },
    "green-percent": {
        "type": int,
        "default": 10,
        "help": "the new version's share of traffic",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '10 seconds'"
    },
}

_AUDIO_OPTIONS = "audio manifest corpus"
_COMMANDS = {
    register_corpus: _AUDIO_OPTIONS,
    validate: f"{_AUDIO_OPTIONS} speakers sentences output",
    extract: f"{_AUDIO_OPTIONS} speakers sentences feature-table job-id",
    register_features: "feature-table version feature-set",
    register_audio_features: "corpus version feature-set",
    discover: "terms output",
    materialize: "feature-set version start end output",
    train: "feature-set version experiment model full-grid folds shards job-id",
    train_listed: "observations features model shards",
    record_loss: "feature-set version shards state output",
    audio_to_model: (
        f"{_AUDIO_OPTIONS} speakers sentences feature-table feature-set experiment model shards job-id"
    ),
    deploy: "model version endpoint",
    stage: "feature-set version experiment model endpoint green-percent shards job-id",
    advance: "feature-set version step",
    score: "requests model output",
    score_observations: "observations model version output",
    classify: f"{_AUDIO_OPTIONS} model output",
    serve: "requests output every",
    watch_accuracy: "requests labels output every",
    report_drift: "requests feature-set version output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "voxmood", description="Speech-emotion jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "workspace", help="the folder with the catalog and the other stores"
        )
        for name in option_names.split():
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    print(options.job(Workspace(build_session(), options.workspace), options))
