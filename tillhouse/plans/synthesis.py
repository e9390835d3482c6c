"""Generate seeded batches of synthetic raw rows that mimic the source data, including its faults.

Each row depends only on the seed, the run time, its row id and the contents of the sampled
tables, so a batch is deterministic across clusters and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    greatest,
    length,
    lit,
    lpad,
    when,
)

from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.functions.faults import Fault, inject_fault
from tillhouse.functions.parsing import AMOUNT_TYPE, format_till_time
from tillhouse.functions.rows import alias_columns, with_codegen_split
from tillhouse.functions.times import as_utc
from tillhouse.operators.ordering import IndexedRows, dense_index
from tillhouse.plans.silver import RETURN, SALE
from tillhouse.sources.schemas import RAW_ORDERS

# Distributions for generated lines. Sequences are uniform; mappings give each value's weight.
PRICES = (89, 99, 129, 159, 189, 229, 259, 299, 349, 399, 449, 549, 649)
DISCOUNT_PERCENTS = (0, 0, 0, 10, 15, 20, 30)
CHANNELS = {"online": 1, "offline": 9}
STATUSES = {SALE: 97, RETURN: 3}
PAYMENT_METHODS = {"TARJETA": 30, "EFECTIVO": 9, "OTRA": 1}
PAYMENT_BRANDS = (
    "Visa",
    "Mastercard",
    "American Express",
    "PayPalRT",
    "OXXO",
    "KUESKI",
)
DEVICES = ("iOS", "Android", "Desktop")
DELIVERIES = ("STANDARD", "EXPRESS", "PICKUP")
MAX_UNITS = 6
MINUTES_PER_RUN = 15
FIRST_STORE_ID = 1000
FIRST_CUSTOMER_ROW = 1_000_000

# Columns that a generated line copies from its sampled customer and product.
BUYER_COLUMNS = ("email",)
ITEM_COLUMNS = ("item", "title", "category", "c_size", "c_color", "c_fit", "c_style")

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class RetailChain:
    """Store and brand names for generated lines. The defaults are fictional."""

    stores: tuple[str, ...] = tuple(f"TIENDA {number:02}" for number in range(1, 16))
    web_store: str = "TIENDA EN LÍNEA"
    brand: str = "CADENA"
    web_brand: str = "CADENA EN LÍNEA"


@dataclass(frozen=True)
class GeneratorRun:
    """Settings for one generator run. Every generated key includes the run timestamp."""

    time: datetime
    seed: int = 0
    chain: RetailChain = RetailChain()

    @property
    def stamp(self) -> str:
        return f"{as_utc(self.time):%Y%m%d%H%M%S}"

    def key(self, row_id: Column) -> Column:
        return concat(lit(f"SYN-{self.stamp}-"), row_id)

    def dice(self, table: str) -> RowRandomGenerator:
        """Return an RNG keyed on `id`. Runs at different times differ even with the same seed."""
        return RowRandomGenerator(f"{self.seed}/{self.stamp}/{table}", col("id"))


def customer_pool(raw: DataFrame) -> IndexedRows:
    """Index raw customers for sampling. `generate_order_lines` needs only `BUYER_COLUMNS`."""
    return _pool(raw, BUYER_COLUMNS)


def product_pool(raw: DataFrame) -> IndexedRows:
    """Index raw products for sampling. `generate_order_lines` needs only `ITEM_COLUMNS`."""
    return _pool(raw, ITEM_COLUMNS)


def clone_customers(customers: IndexedRows, count: int, run: GeneratorRun) -> DataFrame:
    """Copy randomly sampled raw customers, giving each a new id and email."""
    row_id = col("id")
    identity_columns = {
        "internal_customer_id": run.key(row_id),
        "email": concat(lit(f"syn{run.stamp}_"), row_id, lit("@example.com")),
        "rownum": (row_id + FIRST_CUSTOMER_ROW).cast("string"),
    }
    clones = _sample_from_pool(
        _numbers(count, customers), customers, run.dice("customers"), "source"
    )
    return clones.withColumns(identity_columns).drop("id")


def clone_products(products: IndexedRows, count: int, run: GeneratorRun) -> DataFrame:
    """Copy randomly sampled raw products, giving each a new item code."""
    clones = _sample_from_pool(
        _numbers(count, products), products, run.dice("products"), "source"
    )
    return clones.withColumn("item", run.key(col("id"))).drop("id")


def generate_order_lines(
    customers: IndexedRows, products: IndexedRows, count: int, run: GeneratorRun
) -> DataFrame:
    """Generate the last 15 minutes of lines for existing buyers (raw schema without `load_no`)."""
    rng = run.dice("orders")
    # Keep the joins narrow: only row ids and sampled attributes. The wide row is built afterwards.
    lines = _sample_from_pool(
        _numbers(count, customers, products), customers, rng, "buyer"
    )
    lines = _sample_from_pool(lines.select("id", "email"), products, rng, "product")
    lines = lines.withColumns(_random_sale_columns(rng, run))
    fields = _raw_fields(run)
    column_names = (name for name in RAW_ORDERS.names if name != "load_no")
    string_columns = {
        name: fields.get(name, lit(None)).cast("string") for name in column_names
    }
    return lines.select(*alias_columns(string_columns))


def _pool(raw: DataFrame, sort_keys: Sequence[str]) -> IndexedRows:
    """Index rows by content, `sort_keys` first, so other columns do not affect key positions."""
    df = raw.drop("load_no")
    return dense_index(
        df, [*sort_keys, *(name for name in df.columns if name not in sort_keys)]
    )


def _numbers(count: int, *pools: IndexedRows) -> DataFrame:
    """Return one `id` per row to generate, or no rows if any pool is empty."""
    spark = pools[0].rows.sparkSession
    count = count if all(pool.size for pool in pools) else 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    return spark.range(
        count, numPartitions=max(parallelism, count // _MAX_ROWS_PER_TASK + 1)
    )


def _sample_from_pool(
    df: DataFrame, pool: IndexedRows, rng: RowRandomGenerator, salt: str
) -> DataFrame:
    """Join each row to a random row of the pool. The join key is uniform, so there is no skew."""
    keyed_df = df.withColumn("idx", rng.below(salt, max(pool.size, 1)))
    return keyed_df.join(pool.rows, "idx").drop("idx")


def _random_sale_columns(
    rng: RowRandomGenerator, run: GeneratorRun
) -> dict[str, Column]:
    """Return the independently sampled attributes of a sale."""
    minutes = (
        as_utc(run.time) - timedelta(minutes=offset)
        for offset in range(MINUTES_PER_RUN)
    )
    return {
        "sold_at": rng.choice("time", [format_till_time(minute) for minute in minutes]),
        # Cubing the uniform sample makes a quantity of 1 by far the most common.
        "units": 1 + floor(MAX_UNITS * rng.uniform("units") ** 3),
        "unit_price": rng.choice("price", PRICES).cast("decimal(12,1)"),
        "discount_percent": rng.choice("discount", DISCOUNT_PERCENTS),
        "channel": rng.weighted("channel", CHANNELS),
        "status": rng.weighted("status", STATUSES),
        "payment": rng.weighted("payment", PAYMENT_METHODS),
        "card": rng.choice("card", PAYMENT_BRANDS),
        "store": rng.below("store", len(run.chain.stores)).cast("int"),
        "device": rng.choice("device", DEVICES),
        "delivery": rng.choice("delivery", DELIVERIES),
        "fault": rng.below("fault", len(Fault)),
    }


def _raw_fields(run: GeneratorRun) -> dict[str, Column]:
    """Map a sale to the source system's schema, which repeats many values across fields."""
    row_id = col("id").cast("string")
    chain = run.chain
    is_online = col("channel") == "online"
    amount = col("unit_price") * col("units").cast("int")
    repeated_fields = {
        ("order_ref", "s_order_id", "ref_dwh_uniqueid"): run.key(
            lpad(row_id, greatest(length(row_id), lit(9)), "0")
        ),
        ("quantity", "i_order_total_items"): col("units"),
        ("price", "f_original_price"): col("unit_price"),
        ("f_order_discount", "f_item_discount"): (
            amount * col("discount_percent") * expr("0.01")
        ).cast(AMOUNT_TYPE),
        ("s_sales_channel", "s_channel"): col("channel"),
        ("registerdate", "updatedate", "t_modified_date"): lit(
            as_utc(run.time).isoformat(" ", "seconds")
        ),
    }
    constants = {
        "s_market": "MX",
        "s_original_currency": "MXN",
        "s_brand_id": "1",
        "iud": "I",
    }
    online_fields = {
        "s_order_status_ecomm": lit("Completado"),
        "s_channel_ecomm": lit("WEB"),
        "s_device_type_ecomm": col("device"),
        "s_delivery_channel_ecomm": col("delivery"),
    }
    store_name = lit(list(chain.stores))[col("store")]
    return {
        **{name: value for names, value in repeated_fields.items() for name in names},
        **{name: lit(value) for name, value in constants.items()},
        **{name: when(is_online, value) for name, value in online_fields.items()},
        **{
            f"s_item_{name}": col(f"c_{name}")
            for name in ("size", "color", "fit", "style")
        },
        "sheetrow": row_id,
        "order_time": col("sold_at"),
        "email": col("email"),
        "item": col("item"),
        "s_item_name": with_codegen_split(inject_fault(col("title"), col("fault"))),
        "s_item_category": col("category"),
        "f_order_amount": amount,
        "s_order_status": col("status"),
        "s_payment_method": col("payment"),
        "s_payment_brand": when(col("payment") == "TARJETA", col("card")),
        "s_store_id": col("store") + FIRST_STORE_ID,
        "s_store_name": when(is_online, chain.web_store).otherwise(store_name),
        "s_brand_name": when(is_online, chain.web_brand).otherwise(chain.brand),
    }
