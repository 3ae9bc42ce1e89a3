"""Physical plan checks for column pruning, filter pushdown and shuffles."""

import re
from datetime import date

import pytest

from fechadia.operators.quality import detect_volume_anomalies
from fechadia.operators.skew import BROADCAST_LIMIT
from fechadia.plans.catalog import discover_queries
from fechadia.session import session_setting
from fechadia.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    def get_query_plan(name):
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            return get_physical_plan(discover_queries()[name](spark, sample_dir))

    return get_query_plan


def get_shuffle_keys(plan_text):
    """Return the hash partitioning columns of each shuffle, from last to first."""
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan_text)
    return [re.findall(r"(\w+)#\d+", keys) for keys in shuffles]


def test_parsing_uses_one_codegen_stage_without_python_udfs(plan):
    plan_text = plan("fixed_width_parse")
    assert plan_text.startswith("*(1) Project")
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert "struct<linha_id:bigint,texto:string>" in plan_text


def test_product_balance_prunes_columns_and_shuffles_partial_sums_once(plan):
    plan_text = plan("product_day_balance")
    assert get_shuffle_keys(plan_text) == [["produto_id", "data_venda"]]
    assert "partial_sum" in plan_text
    assert "cliente_id" not in plan_text and "recebido_em" not in plan_text


def test_customer_summary_aggregates_by_day_before_joining_large_register(spark, plan):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with session_setting(spark, BROADCAST_LIMIT, 0):
            plan_text = plan("customer_day_summary")
    assert get_shuffle_keys(plan_text)[:2] == [
        ["cliente_id"],
        ["cliente_id", "data_venda"],
    ]
    assert "Broadcast" not in plan_text and "data_nascimento" not in plan_text


def test_name_enrichment_broadcasts_small_register_without_shuffle(plan):
    plan_text = plan("sales_enrich_names")
    assert "BroadcastHashJoin" in plan_text and get_shuffle_keys(plan_text) == []


def test_sale_id_unwrap_scans_once_and_shuffles_by_sender_and_block(plan):
    plan_text = plan("sale_id_unwrap")
    assert get_shuffle_keys(plan_text)[0] == ["origem_id", "_block"]
    assert plan_text.count("FileScan") == 1


def test_audit_sample_filters_unsampled_ranges_before_shuffle(plan):
    plan_text = plan("audit_sample")
    assert "Exchange hashpartitioning" not in plan_text[plan_text.index("LeftSemi") :]


def test_top_products_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan("top_products_per_day"))


def test_date_range_filter_is_pushed_down_to_scan(spark, sample_dir):
    alerts = detect_volume_anomalies(
        read_table(spark, sample_dir, "vendas"), first_day=date(2023, 1, 1)
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        assert "GreaterThanOrEqual(data_venda,2022-12-04)" in get_physical_plan(alerts)


def test_period_rollup_deduplicates_customers_without_expand_or_per_customer_aggregates(
    plan,
):
    plan_text = plan("period_rollup")
    assert "Expand" not in plan_text
    customer_aggregates = re.findall(
        r"keys=\[[^]]*cliente_id[^]]*\], functions=\[([^]]*)\]", plan_text
    )
    assert set(customer_aggregates) == {""}
