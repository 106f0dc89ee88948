import pytest

from tests import by_hand
from tests.support import sorted_tuples
from voxmood import cli
from voxmood.functions.network import NetworkSettings
from voxmood.sources.audio_folder import write_audio_folder
from voxmood.sources.tables import read_table


def test_commands_run_end_to_end_from_audio_folder_to_serving(
    spark, tiny_dir, workspace, tmp_path, capsys, monkeypatch
):
    def run(job, *options):
        cli.main([job, workspace.root, *map(str, options)])
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    file_count = write_audio_folder(
        read_table(spark, tiny_dir, "audio_files"), str(tmp_path / "audio")
    )
    lookup_args = [
        f"--{name}={tiny_dir}/{name}.parquet" for name in ("speakers", "sentences")
    ]
    requests_arg = f"--requests={tiny_dir}/scoring_requests.parquet"
    reason_count = sum(map(len, by_hand.rejections(tiny_dir).values()))

    assert "speech-audio v1.0.0" in run(
        "register-corpus", "--audio", tmp_path / "audio"
    )
    assert run("validate", *lookup_args, "--output", tmp_path / "why").startswith(
        f"{reason_count} reasons"
    )
    assert "speech-features v1.0.0" in run("extract", *lookup_args, "--job-id=first")
    assert "speech-emotion v1.0.0" in run("register-features")
    materialize_output = run(
        "materialize", "--start=2025-01-01", "--output", tmp_path / "offline"
    )
    assert materialize_output.startswith("2025-01-01T00:00:00/..")
    assert "emotion-classifier 1:" in run("train", "--folds=2", "--job-id=first")
    assert "emotion-classifier 1:" in run(
        "audio-to-model", *lookup_args, "--job-id=first"
    )
    assert "blue is emotion-classifier 1" in run("deploy", "--endpoint=kiosk")
    assert "green is version 2" in run(
        "stage", "--endpoint=voice-app", "--green-percent=25"
    )
    assert sorted_tuples(workspace.deployments.read(), "traffic_percent") == [
        (25,),
        (75,),
        (100,),
    ]
    assert run("advance") == "1 endpoints changed\n"
    assert run(
        "discover", "--terms", "FEATURE17", "--output", tmp_path / "found"
    ).startswith("2 ")
    assert "acoustics v1.0.0" in run(
        "register-audio-features", "--feature-set=acoustics"
    )
    observations_arg = f"--observations={tiny_dir}/observations.parquet"
    assert "answers" in run(
        "score-observations", observations_arg, "--output", tmp_path / "heard"
    )
    assert "drifted" in run(
        "report-drift", requests_arg, "--output", tmp_path / "drift"
    )
    labels_arg = f"--labels={tiny_dir}/request_labels.parquet"
    assert "weekly" in run(
        "watch-accuracy", requests_arg, labels_arg, "--output", tmp_path / "weeks"
    )
    monkeypatch.setattr(cli, "FINAL_NETWORK", NetworkSettings(max_epochs=2))
    state_arg = f"--state={tmp_path / 'state'}"
    assert run("record-loss", state_arg, "--output", tmp_path / "loss").startswith(
        "2 epochs"
    )
    assert run("classify", "--output", tmp_path / "labels").startswith(
        f"{file_count} recordings"
    )

    run("score", requests_arg, "--output", tmp_path / "scored")
    run("serve", requests_arg, "--output", tmp_path / "served")
    request_ids = set(
        sorted_tuples(read_table(spark, tiny_dir, "scoring_requests"), "request_id")
    )
    for table in ("scored", "served/table"):
        assert (
            set(sorted_tuples(spark.read.parquet(str(tmp_path / table)), "request_id"))
            == request_ids
        )


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["extract", "workspace"])
    assert "--speakers" in capsys.readouterr().err
