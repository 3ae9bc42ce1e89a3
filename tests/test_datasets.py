"""Tests for publishing date-partitioned datasets. The edge-case names are synthetic."""

import csv
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fechadia.schemas import CUSTOMER_SCHEMA, RECEIVED_SALE_SCHEMA, STRING, record
from fechadia.session import session_setting
from fechadia.storage.datasets import (
    FORMATS,
    MIN_ROWS_PER_FILE,
    OverwriteMode,
    get_day_partitions,
    files_by_count,
    publish,
    read_published,
)
from tests.awkward import NAMES
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows,
    list_data_files,
    folders,
    make_register_df,
    find_rewritten_folders,
    collect_row_counts,
    make_sale,
    make_sales_df,
)

FIRST = [make_sale(1, day=DAY_1), make_sale(2, day=DAY_2), make_sale(3, day=None)]
SECOND_BATCH = [make_sale(4, day=DAY_2), make_sale(5, day=DAY_3)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_with_one_partition_per_day(spark, tmp_path, file_format):
    publish(make_sales_df(spark, *FIRST), str(tmp_path), file_format)
    assert folders(tmp_path) == {
        "data_venda=2023-03-01": 1,
        "data_venda=2023-03-02": 1,
        "data_venda=__HIVE_DEFAULT_PARTITION__": 1,
    }
    assert_rows(
        read_published(spark, str(tmp_path), RECEIVED_SALE_SCHEMA, file_format), FIRST
    )


def test_partition_column_is_not_stored_in_data_files(spark, tmp_path):
    publish(make_sales_df(spark, make_sale()), str(tmp_path))
    (file,) = list_data_files(tmp_path)
    assert "data_venda" not in pq.read_schema(tmp_path / file).names


def test_full_overwrite_ignores_session_partition_overwrite_mode(spark, tmp_path):
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        publish(make_sales_df(spark, *FIRST), str(tmp_path))
        publish(make_sales_df(spark, *SECOND_BATCH), str(tmp_path))
    assert_rows(
        read_published(spark, str(tmp_path), RECEIVED_SALE_SCHEMA), SECOND_BATCH
    )
    assert not (tmp_path / f"data_venda={DAY_1}").exists()


def test_dynamic_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    publish(make_sales_df(spark, *FIRST), str(tmp_path))
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        publish(
            make_sales_df(spark, *SECOND_BATCH),
            str(tmp_path),
            replace=OverwriteMode.WRITTEN_FOLDERS,
        )
    changed_partitions = find_rewritten_folders(files_before, list_data_files(tmp_path))
    assert changed_partitions == {f"data_venda={DAY_2}", f"data_venda={DAY_3}"}
    assert_rows(
        read_published(spark, str(tmp_path), RECEIVED_SALE_SCHEMA),
        FIRST[::2] + SECOND_BATCH,
    )


def test_date_filter_prunes_other_partitions(spark, tmp_path):
    publish(make_sales_df(spark, *FIRST), str(tmp_path))
    for file in list_data_files(tmp_path):
        if str(DAY_1) not in file:
            (tmp_path / file).write_text("made unreadable for the test")
    published_df = read_published(spark, str(tmp_path), RECEIVED_SALE_SCHEMA)
    assert_rows(published_df.filter(F.col("data_venda") == DAY_1), FIRST[:1])
    partitions = get_day_partitions(DAY_1 - timedelta(6), DAY_1)
    assert_rows(
        read_published(spark, str(tmp_path), RECEIVED_SALE_SCHEMA, folders=partitions),
        FIRST[:1],
    )


def test_csv_preserves_edge_case_names_for_spark_and_python_readers(spark, tmp_path):
    register_df = make_register_df(spark, *enumerate(NAMES))
    publish(register_df.coalesce(1), str(tmp_path), "csv")
    assert_rows(
        read_published(spark, str(tmp_path), CUSTOMER_SCHEMA, "csv"),
        collect_row_counts(register_df),
    )
    (file,) = list_data_files(tmp_path)
    with open(tmp_path / file, newline="", encoding="utf-8") as csv_file:
        assert [row["nome"] for row in csv.DictReader(csv_file)] == [
            name or "" for name in NAMES
        ]


def test_csv_header_mismatch_fails_instead_of_shifting_values(spark, tmp_path):
    publish(make_register_df(spark, (1, "Ana")), str(tmp_path), "csv")
    reordered_schema = record(cliente_id=STRING, data_nascimento=STRING, nome=STRING)
    with pytest.raises(Exception, match="header does not conform"):
        read_published(spark, str(tmp_path), reordered_schema, "csv").collect()


def test_rejects_unsupported_format_and_unpartitioned_dynamic_overwrite(
    spark, tmp_path
):
    register_df = make_register_df(spark, (1, "Ana"))
    with pytest.raises(ValueError, match="json"):
        publish(register_df, str(tmp_path), "json")
    with pytest.raises(ValueError, match="data_venda"):
        publish(register_df, str(tmp_path), replace=OverwriteMode.WRITTEN_FOLDERS)


def make_date_skewed_df(spark, peak_day):
    """Generate 600,000 rows on ``peak_day`` and 100 on each of ten other days, across all tasks."""
    low_volume_day = F.date_add(F.lit(DAY_2), (F.col("id") % 10).cast("int"))
    sale_date = F.when(F.col("id") % 601 == 0, low_volume_day).otherwise(
        F.lit(peak_day)
    )
    return spark.range(601_000, numPartitions=8).withColumn("data_venda", sale_date)


@pytest.mark.parametrize("peak_day", [DAY_1, None])
def test_only_skewed_partition_is_split_by_row_count(spark, tmp_path, peak_day):
    publish(make_date_skewed_df(spark, peak_day), str(tmp_path), arrange=files_by_count)
    *other_file_counts, peak_file_count = sorted(folders(tmp_path).values())
    assert other_file_counts == [1] * 10
    assert 1 < peak_file_count <= 600_000 // MIN_ROWS_PER_FILE
    assert spark.read.parquet(str(tmp_path)).count() == 601_000


def test_skewed_partition_is_split_by_size(spark, tmp_path):
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"
    ):
        publish(make_date_skewed_df(spark, DAY_1), str(tmp_path))
    assert folders(tmp_path)[f"data_venda={DAY_1}"] > 1
