"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from fleetlake.cli import main
from fleetlake.operators.retention import orphan_files
from fleetlake.plans.cleanup import (
    FILES_TO_DELETE,
    KEPT_MANIFESTS,
    KEPT_SNAPSHOTS,
    ColdStoreMetadata,
)
from fleetlake.queries.clock import AS_OF
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.lake import READINGS, USER_METRICS


def options(**values):
    return [f"--{name.replace('_', '-')}={value}" for name, value in values.items()]


def test_cleanup_leaves_no_orphan_files(spark, lake, data_dir):
    arguments = options(
        data=data_dir, lake=lake.root, database=lake.database, now=AS_OF
    )
    assert main(["cleanup", *arguments]) == 0
    to_delete_df = lake[FILES_TO_DELETE].read()
    remaining_df = ColdStoreMetadata.of(Dataset(spark, data_dir)).objects.join(
        to_delete_df, "object_path", "anti"
    )
    retained_metadata = (lake[spec].read() for spec in (KEPT_SNAPSHOTS, KEPT_MANIFESTS))
    assert not to_delete_df.isEmpty()
    assert orphan_files(*retained_metadata, remaining_df, AS_OF).isEmpty()


def test_queries_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "storage_trend: " in capsys.readouterr().out
    output = tmp_path / "result"
    assert (
        main(["query", *options(data=data_dir, name="storage_trend", output=output)])
        == 0
    )
    assert not spark.read.parquet(str(output)).isEmpty()


@pytest.mark.parametrize(
    "arguments",
    [
        ["archive", "--lake=unused", "--date=2026-02-30"],
        ["query", "--data=unused", "--name=no"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
