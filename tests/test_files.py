"""Reading text files, by name and by a list of names."""

from tessera.sources.files import scan_manifest, scan_text


def test_text_files_of_a_manifest(spark, tmp_path):
    for name, text in {"a": "one\n\ntwo\n", "b": "three", "c": "left out\n"}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    listed = tmp_path / "manifest"
    listed.write_text(f"{tmp_path}/a.txt\n\n{tmp_path}/b.txt\n{tmp_path}/a.txt\n")
    got = sorted((r.src_path.rsplit("/", 1)[1], r.value) for r in scan_manifest(spark, str(listed)).collect())
    assert got == [("a.txt", ""), ("a.txt", "one"), ("a.txt", "two"), ("b.txt", "three")]
    assert [r.value for r in scan_text(spark, str(tmp_path / "c.txt")).collect()] == ["left out"]
