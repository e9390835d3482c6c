"""Test data builders and assertion helpers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.queries.sql import statement
from tillhouse.sources.inputs import ParquetInput

NOON = datetime(2026, 1, 12, 12)


def make_raw_order_line(**overrides) -> dict:
    """Build a valid raw order line. The buyer is fictional, like everyone in these tests."""
    return {
        "order_ref": "L1",
        "email": "ana@shop.example",
        "order_time": "Jan 5 2026  2:07PM",
        "item": "SOAP",
        "s_item_name": "Jabón",
        "s_item_category": "Cuerpo > Jabones",
        "quantity": "2",
        "price": "5",
        "f_order_amount": "10",
        "s_store_name": "CENTRO",
        "s_sales_channel": "offline",
        "s_payment_method": "TARJETA",
        "s_order_status": "Venta",
        "load_no": 0,
    } | overrides


def make_raw_customer(**overrides) -> dict:
    return {
        "internal_customer_id": "C1",
        "email": "ana@shop.example",
        "load_no": 0,
    } | overrides


def make_raw_product(**overrides) -> dict:
    return {"item": "SOAP", "title": "Jabón", "price": "5", "load_no": 0} | overrides


def make_correction(
    correction_id: int, item: str | None, hour: int = 0, **fields
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "corrected_at": datetime(2026, 1, 13, hour),
    }
    return {"item": item} | metadata | fields


def make_app_order(order_id: str | None, **overrides) -> dict:
    defaults = {
        "order_ts": NOON,
        "store_name": "CENTRO",
        "quantity": 1,
        "order_amount": Decimal(10),
    }
    return {"order_id": order_id} | defaults | overrides


def make_app_request(request_id: int, order_id: str | None, **overrides) -> dict:
    metadata = {"request_id": request_id, "batch_id": 1, "received_at": NOON}
    return make_app_order(order_id) | metadata | overrides


def make_app_change(change_id: int, change_op: str, order_id: str, **overrides) -> dict:
    row = {"order_id": order_id} if change_op == "delete" else make_app_order(order_id)
    return (
        row
        | {"change_id": change_id, "change_op": change_op, "committed_at": NOON}
        | overrides
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def apply(
    spark: SparkSession, column_fn, values: Iterable, value_type: str = "string"
) -> list:
    """Evaluate a column function on each value, in executor tasks rather than at planning time."""
    df = create_df(
        spark, f"position int, value {value_type}", enumerate(values)
    ).repartition(2)
    results = df.select("position", column_fn(col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def collect_sorted(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


class LandingDirectory(ParquetInput):
    """An input directory that tests write Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        super().__init__(spark, str(folder), f"inbox-{uuid.uuid4().hex}", schema)
        (folder / self.name).mkdir()

    def deliver(self, *rows: dict) -> None:
        file = f"{self.folder}/{self.name}/{uuid.uuid4().hex}.parquet"
        pq.write_table(_to_arrow_table(self.schema, rows), file)


@contextmanager
def crashing(owner: object, method: str, when: str = "before") -> Iterator[None]:
    """Inject an error just before or after the method runs and assert that the block raises it."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if when == "after":
            original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, crash)
        yield


def corrupt_parquet_files(folder: str | Path) -> None:
    """Overwrite the Parquet files under a directory with zeros so that reads fail."""
    files = list(Path(folder).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return pa.table(conn.sql(sql))


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(statement(name), data_dir)


def index_by_key(table: pa.Table, *key: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[name] for name in key): row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows, f"{key} is not a key"
    return rows_by_key


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in sort_columns)),
            key=_nulls_first_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{sort_columns}:\n{actual_row} !=\n{expected_row}"


def is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
