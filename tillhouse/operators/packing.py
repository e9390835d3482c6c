"""Pack short string columns into one to avoid per-column offsets and padding in a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    nullif,
    split,
    when,
)

from tillhouse.functions.rows import with_codegen_split

_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_string_columns(
    df: DataFrame, string_cols: Sequence[str], packed_col: str
) -> DataFrame:
    """Replace `string_cols` with a single delimited string column, `packed_col`.

    Rows containing invalid UTF-8, the separator or the null marker could not be split back
    losslessly, so they fall back to an array in `<packed_col>_list`.
    """
    delimited = concat_ws(
        _SEPARATOR, *(coalesce(name, lit(_NULL)) for name in string_cols)
    )
    content = concat_ws("", *string_cols)
    is_packable = (
        is_valid_utf8(delimited)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    fallback = with_codegen_split(when(~is_packable, array(*string_cols)))
    return df.withColumns(
        {packed_col: when(is_packable, delimited), f"{packed_col}_list": fallback}
    ).drop(*string_cols)


def unpack_string_columns(
    df: DataFrame, string_cols: Sequence[str], packed_col: str
) -> DataFrame:
    """Reverse `pack_string_columns`, byte for byte. The restored columns are appended last."""
    array_col = f"{packed_col}_list"
    null_marker = when(isnotnull(packed_col), _NULL)
    df = df.withColumns(
        {
            array_col: coalesce(array_col, split(packed_col, _SEPARATOR)),
            packed_col: null_marker,
        }
    )
    values = (
        with_codegen_split(nullif(get(array_col, i), packed_col))
        for i in range(len(string_cols))
    )
    return df.withColumns(dict(zip(string_cols, values))).drop(packed_col, array_col)
