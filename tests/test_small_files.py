from mikomi.plans import loading
from mikomi.schema import CATEGORY_SCHEMA
from tests.awkward_data import csv_text
from tests.support import configured, count_started_tasks


def test_load_categories_reads_multiple_small_files_per_task(spark, output, tmp_path):
    input_dir, n_files = tmp_path / "inbox", 1_000
    input_dir.mkdir()
    for i in range(n_files):
        (input_dir / f"{i}.csv").write_bytes(
            csv_text([], CATEGORY_SCHEMA.names[1:]).encode()
        )
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    tasks_before = count_started_tasks(spark)
    with configured(spark, spark_conf):
        loading.load_categories(str(input_dir), output)
    assert (
        count_started_tasks(spark) - tasks_before
        < n_files / 5 + 4 * spark.sparkContext.defaultParallelism
    )
    assert output.read("category_refused_files").count() == n_files
