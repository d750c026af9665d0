import pytest

from txnrisk.sources import fs


def test_atomic_write_never_replaces(spark, tmp_path):
    path = str(tmp_path / "doc.json")
    fs.write_text_atomic(spark, path, "one")
    assert fs.read_text(spark, path) == "one"
    with pytest.raises(FileExistsError):
        fs.write_text_atomic(spark, path, "two")
    assert fs.read_text(spark, path) == "one"


def test_versions_read_the_highest(spark, tmp_path):
    folder = str(tmp_path / "manifests")
    assert fs.read_latest_version(spark, folder) is None
    for seq, text in ((1, "a"), (2, "b"), (10, "c")):
        fs.write_versioned(spark, folder, seq, text)
    assert fs.read_latest_version(spark, folder) == "c"


def test_run_folders_are_new_and_ordered(spark, tmp_path):
    base = str(tmp_path)
    first, second = fs.new_run_folder(base), fs.new_run_folder(base)
    assert first != second and first < second
    assert fs.latest_complete_run(spark, base, "report/_SUCCESS") is None
