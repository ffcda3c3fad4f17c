"""Tests for the corpus CLI, using synthetic files and documents."""

from lapledger.llm.__main__ import main
from lapledger.llm.token_files import read_documents
from tests.llm.corpus import make_documents, table
from tests.support import sorted_tuples


def test_writes_license_for_each_file(spark, tmp_path):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c.py", "pass"),
        ("d.py", "pass"),
    ]
    table(spark, "path string, text string", files).write.parquet(
        f"{tmp_path}/files.parquet"
    )
    main(["file_licenses", str(tmp_path), f"{tmp_path}/out"], spark)
    actual = spark.read.parquet(f"{tmp_path}/out").select("path", "license")
    assert dict(actual.collect()) == {
        "a/LICENSE": "MIT",
        "a/b/c.py": "MIT",
        "d.py": None,
    }


def test_writes_token_files_to_output_directory(spark, tmp_path):
    make_documents(spark, ["one two", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_files", str(tmp_path), f"{tmp_path}/out"], spark)
    assert sorted_tuples(read_documents(spark, f"{tmp_path}/out").drop("ids")) == [
        (0, 0, 3),
        (1, 3, 1),
    ]
