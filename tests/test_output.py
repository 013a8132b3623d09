from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mikomi.errors import MikomiError, MissingColumnsError, MissingInputError
from mikomi.schema import SHOP_SCHEMA
from mikomi.session import default_settings, new_scratch_path, get_checkpoint_dir
from mikomi.sources.output import KeyedTable
from mikomi.sources.tables import read_table


def test_failed_write_preserves_previous_version(spark, output):
    output.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        output.write(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert output.read("numbers").count() == 3
    output.write("numbers", spark.range(5))
    assert output.read("numbers").count() == 5


def test_table_without_success_marker_is_treated_as_missing(spark, output):
    output.write("numbers", spark.range(3))
    Path(output.current("numbers"), "_SUCCESS").unlink()
    assert not output.has("numbers")
    with pytest.raises(MissingInputError):
        output.read("numbers")


def test_write_preserves_unrelated_files(spark, output):
    note = Path(output.root, "numbers", "note.txt")
    note.parent.mkdir(parents=True)
    note.write_text("keep")
    output.write("numbers", spark.range(3))
    assert note.read_text() == "keep" and output.read("numbers").count() == 3


def test_upserts_match_dict_updates_across_compactions(spark, output):
    table = KeyedTable(output, "values", ["id"], "id bigint, turn int", max_changes=3)
    expected = {}
    assert table.read().isEmpty()
    for batch_id, (start, stop) in enumerate(
        [(0, 6), (4, 8), (4, 8), (0, 0), (7, 9), (1, 2), (1, 5)]
    ):
        snapshot_df = table.read()
        table.upsert(spark.range(start, stop).withColumn("turn", F.lit(batch_id)))
        assert dict(snapshot_df.collect()) == expected
        expected |= dict.fromkeys(range(start, stop), batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_small_upserts_are_compacted_without_rewriting_base_table(spark, output):
    table = KeyedTable(output, "values", ["id"], "id bigint, turn int", max_changes=2)
    table.replace(spark.range(100_000).withColumn("turn", F.lit(0)))
    for batch_id in range(1, 6):
        table.upsert(
            spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
                "turn", F.lit(batch_id)
            )
        )
    assert dict(table.read().filter("turn > 0").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
    }
    assert table.read().count() == 100_000
    version_dirs = sorted(
        {Path(file).parent.name for file in table.read().inputFiles()}
    )
    assert len(version_dirs) == 2 and version_dirs[0] == "v000001"


def test_read_table_raises_on_missing_path_or_columns(spark, tiny_dir):
    with pytest.raises(MissingInputError, match="mikomi load"):
        read_table(spark, f"{tiny_dir}/nothing.parquet", SHOP_SCHEMA)
    with pytest.raises(MissingColumnsError, match="sakaya_dealer_cd"):
        read_table(spark, f"{tiny_dir}/category_months.parquet", SHOP_SCHEMA)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MikomiError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key) == "0"
