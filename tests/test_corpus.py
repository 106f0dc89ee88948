import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    get_physical_plan,
    read_rows,
    sorted_tuples,
)
from voxmood.operators import corpus
from voxmood.queries import corpus as queries
from voxmood.queries.inputs import read_lookup_tables
from voxmood.sources import audio_folder
from voxmood.sources.audio_folder import list_audio, scan_audio, write_audio_folder
from voxmood.sources.tables import read_table


def test_codes_are_null_when_filename_is_too_short(spark):
    files = create_df(
        spark, "filepath string", [".wav"], ["a"], ["😀üxy"], ["03a01_x_Fa.copy.wav"]
    )
    assert sorted_tuples(corpus.parse_clip_names(files).drop("filepath")) == [
        ("", None, None, None, None),
        ("03a01_x_Fa", "03", "a01", "F", "a"),
        ("a", None, None, None, "a"),
        ("😀üxy", "😀ü", None, "x", "y"),
    ]


@pytest.mark.parametrize(
    ("filepath", "code"),
    [
        ("99a01Fa.wav", "speaker"),
        ("03a03Fa.wav", "sentence"),
        ("03a01fa.wav", "emotion"),
    ],
)
def test_unknown_code_raises_by_default_or_drops_file(spark, odd_dir, filepath, code):
    files = create_df(spark, "filepath string", [filepath], ["03a01Fa.wav"])
    lookups = read_lookup_tables(spark, odd_dir)
    with pytest.raises(Exception, match=f"unknown {code} code in {filepath}"):
        corpus.add_clip_metadata(files, *lookups).count()
    valid_files = corpus.add_clip_metadata(files, *lookups, on_unknown="drop")
    assert sorted_tuples(valid_files, "filename", "age", "emotion") == [
        ("03a01Fa", 31, "freude")
    ]


def test_clip_metadata_prunes_content_column(spark, data_dir):
    assert "content" not in get_physical_plan(queries.clip_metadata(spark, data_dir))


def test_validate_corpus(spark, any_dir):
    rejections = by_hand.rejections(any_dir)
    expected = [(path, reason) for path in rejections for reason in rejections[path]]
    assert_same_rows(queries.validate_corpus(spark, any_dir).collect(), expected)


def test_labelled_extraction_does_not_shuffle_audio(spark, data_dir):
    files = read_table(spark, data_dir, "audio_files")
    plan = get_physical_plan(
        corpus.extract_labelled(files, *read_lookup_tables(spark, data_dir))
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_scan_audio_includes_hidden_and_empty_files(spark, odd_dir, tmp_path):
    recordings = read_table(spark, odd_dir, "audio_files")
    folder = tmp_path / "Süd 100%"
    assert write_audio_folder(recordings, str(folder)) == recordings.count()
    (folder / "nested").mkdir()
    (folder / "nested" / "03a01Wz.wav").write_bytes(b"not in the flat folder")
    assert sorted_tuples(scan_audio(spark, str(folder))) == sorted_tuples(recordings)

    files = {
        row["filepath"]: row["content"] for row in read_rows(odd_dir, "audio_files")
    }
    filenames = {path.split(".")[0] for path in files}
    assert sorted_tuples(corpus.corpus_summary(list_audio(spark, str(folder)))) == [
        (len(files), len(filenames), sum(map(len, files.values())), min(files))
    ]


def test_manifest_bypasses_directory_listing(spark, odd_dir, tmp_path, monkeypatch):
    recordings = read_table(spark, odd_dir, "audio_files")
    folder = str(tmp_path / "audio")
    write_audio_folder(recordings, folder)
    monkeypatch.setattr(audio_folder, "_list_mounted", pytest.fail)
    manifest = recordings.where("filepath < '08' OR filepath = 'x'")
    assert sorted_tuples(
        scan_audio(spark, folder, manifest.union(manifest))
    ) == sorted_tuples(manifest)
    with pytest.raises(Exception, match="gone.wav"):
        list_audio(
            spark, folder, create_df(spark, "filepath string", ("gone.wav",))
        ).collect()


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    sizes = {"a.wav": 3, ".hidden": 2, "_also": 1, "empty": 0, "ü 1.wav": 5}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "nested").mkdir()
    # Simulate a remote file system with ViewFs, which only Hadoop can resolve.
    mount_key = "fs.viewfs.mounttable.remote.link./corpus"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    monkeypatch.setattr(audio_folder, "_FILES_PER_PAGE", 2)
    listing = list_audio(spark, "viewfs://remote/corpus").dropna()
    assert dict(sorted_tuples(listing, "filepath", "size_bytes")) == sizes
    assert list_audio(spark, "viewfs://remote/corpus/nested").isEmpty()


def test_empty_folder_has_zero_counts_and_missing_folder_raises(spark, tmp_path):
    assert sorted_tuples(corpus.corpus_summary(list_audio(spark, str(tmp_path)))) == [
        (0, 0, 0, None)
    ]
    with pytest.raises(FileNotFoundError):
        list_audio(spark, str(tmp_path / "missing"))


def test_write_audio_folder_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    unsafe_files = create_df(spark, "audio_files", ("../outside.wav", day(0), b""))
    with pytest.raises(FileExistsError):
        write_audio_folder(unsafe_files, str(tmp_path))
    with pytest.raises(Exception, match="flat folder"):
        write_audio_folder(unsafe_files, str(tmp_path / "new"))
    assert not (tmp_path / "outside.wav").exists()
