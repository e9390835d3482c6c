"""A table that supports row-level deletes and exposes its commits as a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import DataType, LongType, StringType, StructType

from tillhouse.sources.schemas import with_columns
from tillhouse.sources.tables import VERSION, AppendTable

# The inserting commit's version and an ID within that commit distinguish duplicate rows.
ROW_ID = ["inserted_in", "row_no"]


class RevisableTable(AppendTable):
    """A table stored as insert and delete records. Its current rows are inserts minus deletes.

    `hidden_columns` are stored with each row and exposed by `stored_rows`, but not by `read` or
    `change_feed`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        **hidden_columns: DataType,
    ):
        metadata_columns = {
            **dict.fromkeys(ROW_ID, LongType()),
            "change_type": StringType(),
        }
        storage_schema = with_columns(schema, **hidden_columns, **metadata_columns)
        super().__init__(spark, path, storage_schema, ["change_type", *partition_by])
        self._shown = schema.names
        self._hidden = list(hidden_columns)

    def append(
        self, df: DataFrame, version: int | None = None, note: dict | None = None
    ) -> None:
        self.revise(df, None, version, note)

    def revise(
        self,
        inserts_df: DataFrame,
        deletes_df: DataFrame | None,
        version: int | None = None,
        note: dict | None = None,
    ) -> None:
        """Apply inserts and deletes in one commit. `deletes_df` must come from `stored_rows`."""
        version = self.last_version() + 1 if version is None else version
        row_ids = dict(
            zip(ROW_ID, (lit(version).cast("long"), monotonically_increasing_id()))
        )
        changes_df = inserts_df.select(*self._shown, *self._hidden)
        changes_df = changes_df.withColumns({**row_ids, "change_type": lit("insert")})
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.withColumn("change_type", lit("delete"))
            )
        has_deletes = deletes_df is not None or self.note().get("revised", False)
        self._write(changes_df, version, {**(note or {}), "revised": has_deletes})

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.stored_rows(as_of).select(*self._shown)

    def stored_rows(self, as_of: int | None = None) -> DataFrame:
        """Read the latest or `as_of` version, including hidden columns and row IDs."""
        as_of = (
            self.last_version() if as_of is None else min(as_of, self.last_version())
        )
        changes_df = self.appended(last=as_of)
        inserts_df = changes_df.filter("change_type = 'insert'").select(
            *self._shown, *self._hidden, *ROW_ID
        )
        if not self.note(as_of).get("revised"):
            return inserts_df
        deletes_df = changes_df.filter("change_type = 'delete'").select(ROW_ID)
        remaining_df = inserts_df.filter(~self._is_final()).join(
            deletes_df, ROW_ID, "left_anti"
        )
        return inserts_df.filter(self._is_final()).unionByName(remaining_df)

    def change_feed(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return the inserts and deletes from versions `first` to `last`, inclusive."""
        return self.appended(first, last).select(VERSION, "change_type", *self._shown)

    def _is_final(self) -> Column:
        """Return a predicate for rows that are never deleted and can skip the delete anti-join."""
        return lit(False)
