"""Generated batches match the expected distributions and depend only on the seed and input data."""

import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    run_reference_query,
    create_df,
    make_raw_customer,
    collect_sorted,
)
from tillhouse.functions.parsing import format_till_time
from tillhouse.plans import synthesis
from tillhouse.plans.synthesis import GeneratorRun
from tillhouse.queries.common import read_raw_tables
from tillhouse.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS

NUM_LINES = 8000


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_raw_tables(spark, data_dir)


@pytest.fixture(scope="module")
def pools(sources):
    customers = sources["customers"]
    products = sources["products"]
    return synthesis.customer_pool(customers), synthesis.product_pool(products)


@pytest.fixture(scope="module")
def lines(pools) -> list[dict]:
    batch_df = synthesis.generate_order_lines(*pools, NUM_LINES, GeneratorRun(NOON))
    return batch_df.orderBy("order_ref").toArrow().to_pylist()


def assert_matches_distribution(values: list, weights: dict) -> None:
    observed = Counter(values)
    total_weight = sum(weights.values())
    assert observed.keys() <= weights.keys()
    for value, weight in weights.items():
        probability = weight / total_weight
        stddev = math.sqrt(len(values) * probability * (1 - probability))
        assert abs(observed[value] - len(values) * probability) <= 5 * stddev + 2, value


def test_lines_have_raw_schema_and_consecutive_ids(lines):
    assert list(lines[0]) == RAW_ORDERS.names[:-1]
    expected_ids = [f"SYN-20260112120000-{number:09}" for number in range(NUM_LINES)]
    assert [line["order_ref"] for line in lines] == expected_ids


def test_sampled_values_match_expected_distributions(lines, sources):
    def get_column(name: str) -> list:
        return [line[name] for line in lines]

    assert_matches_distribution(
        get_column("s_sales_channel"), {"online": 10, "offline": 90}
    )
    assert_matches_distribution(
        get_column("s_order_status"), {"Devolución": 3, "Venta": 97}
    )
    assert_matches_distribution(
        get_column("s_payment_method"), {"TARJETA": 75, "EFECTIVO": 22.5, "OTRA": 2.5}
    )
    assert_matches_distribution(
        list(map(Decimal, get_column("price"))), Counter(synthesis.PRICES)
    )
    quantity_weights = {
        str(n): (n / 6) ** (1 / 3) - ((n - 1) / 6) ** (1 / 3) for n in range(1, 7)
    }
    assert_matches_distribution(get_column("quantity"), quantity_weights)
    time_weights = Counter(
        format_till_time(NOON - timedelta(minutes=offset)) for offset in range(15)
    )
    assert_matches_distribution(get_column("order_time"), time_weights)
    for table, name in (("customers", "email"), ("products", "item")):
        assert_matches_distribution(
            get_column(name), Counter(row[name] for row in sources[table].collect())
        )


def test_dependent_columns_are_consistent(lines):
    discount_percentages = []
    for line in lines:
        amount = Decimal(line["f_order_amount"])
        assert amount == Decimal(line["price"]) * int(line["quantity"])
        assert (line["s_device_type_ecomm"] is None) == (
            line["s_sales_channel"] == "offline"
        )
        assert (line["s_payment_brand"] is None) == (
            line["s_payment_method"] != "TARJETA"
        )
        assert (line["s_market"], line["s_original_currency"]) == ("MX", "MXN")
        discount_percentages.append(100 * Decimal(line["f_order_discount"]) / amount)
    assert_matches_distribution(
        discount_percentages, {0: 3, 10: 1, 15: 1, 20: 1, 30: 1}
    )


def test_item_names_are_product_titles_with_injected_faults(lines, data_dir):
    faults = run_reference_query("text_fault_injection", data_dir).to_pylist()
    allowed_pairs = {(row["item"], row["faulty_name"]) for row in faults}
    assert {(line["item"], line["s_item_name"]) for line in lines} <= allowed_pairs


def test_seed_determines_batch_regardless_of_partitioning(sources, pools, setting):
    def collect_clones(pool, seed: int) -> list[tuple]:
        return collect_sorted(
            synthesis.clone_customers(pool, 300, GeneratorRun(NOON, seed))
        )

    setting("spark.sql.adaptive.enabled", False)
    repartitioned_pool = synthesis.customer_pool(
        sources["customers"].repartition(5, "phone")
    )
    assert (
        collect_clones(repartitioned_pool, seed=1)
        == collect_clones(pools[0], seed=1)
        != collect_clones(pools[0], seed=2)
    )


def test_empty_pool_generates_no_rows(spark):
    customers = synthesis.customer_pool(
        create_df(spark, RAW_CUSTOMERS, [make_raw_customer()])
    )
    products = synthesis.product_pool(create_df(spark, RAW_PRODUCTS, []))
    assert synthesis.generate_order_lines(
        customers, products, 10, GeneratorRun(NOON)
    ).isEmpty()
    assert synthesis.clone_products(products, 10, GeneratorRun(NOON)).isEmpty()
