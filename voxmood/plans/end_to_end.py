"""Restartable end-to-end pipeline from raw recordings to a registered model."""

from pyspark.sql import DataFrame

from voxmood.functions.network import FINAL_NETWORK, NetworkSettings
from voxmood.operators.scoring import predict
from voxmood.operators.training import Sharding
from voxmood.operators.validation import Holdout
from voxmood.plans.feature_set import register_feature_table, load_registered_examples
from voxmood.plans.feature_table import publish_feature_table
from voxmood.plans.training import fit_and_register
from voxmood.stores.workspace import Names, Workspace


def audio_to_model(
    files: DataFrame,
    speakers: DataFrame,
    sentences: DataFrame,
    workspace: Workspace,
    job_id: str | None = None,
    names: Names = Names(),
    settings: NetworkSettings = FINAL_NETWORK,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Publish the features, register them as a feature set, and train on that set.

    Each of the three jobs tags its catalog entry with ``job_id``. A restart with the same ID skips
    jobs whose entries already exist, making the pipeline idempotent. Returns every example with
    its ``split`` and the registered model's ``prediction``.
    """
    catalog = workspace.catalog
    store = workspace.features
    table_entry = publish_feature_table(
        files, speakers, sentences, catalog, names.feature_table, job_id
    )

    feature_set = catalog.registered_by(job_id, "feature_set", names.feature_set)
    if not feature_set:
        feature_set = register_feature_table(
            workspace.spark,
            table_entry.path,
            workspace.root,
            names.feature_set,
            spec_asset=names.specification,
            job_id=job_id,
        ).feature_set

    feature_set_ref = feature_set.name, feature_set.version
    holdout = Holdout.of(
        load_registered_examples(store, *feature_set_ref), sharding=sharding
    )
    features = store.feature_list(*feature_set_ref)
    model_entry = fit_and_register(
        holdout, workspace, names.experiment, names.model, settings, job_id, features
    )
    return predict(
        holdout.examples,
        workspace.models.load(model_entry.name, model_entry.version).classifier,
    )
