"""Tests for wide table storage, using synthetic search hits."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cliptrail.operators.detection import MAX_NESTED_NAMES
from cliptrail.plans.search_hits import hit_table, load_hits
from tests.helpers import assert_rows, to_multiset, make_text_files_df

SAMPLE_VALUES_BY_TYPE = {"int64": 7, "double": 1.5, "bool": True, "string": "x"}


def load(spark, workspace, hits):
    return load_hits(workspace, make_text_files_df(spark, {"hits": json.dumps(hits)}))


def test_stores_ten_thousand_columns_with_reported_types(spark, workspace):
    arrow_types = {f"key{i}": [*SAMPLE_VALUES_BY_TYPE][i % 4] for i in range(10_000)}
    columns_df = load(
        spark,
        workspace,
        [
            {"common": 1, key: SAMPLE_VALUES_BY_TYPE[dtype]}
            for key, dtype in arrow_types.items()
        ],
    )
    arrow_to_spark_type = {"int64": "bigint", "bool": "boolean"}
    expected_columns = [
        (key, arrow_to_spark_type.get(dtype, dtype))
        for key, dtype in arrow_types.items()
    ]
    assert_rows(
        columns_df, "column_name data_type", [*expected_columns, ("common", "bigint")]
    )

    table_path = Path(hit_table(workspace).path)
    stored_columns = {}
    for group_dir in (table_path, *table_path.glob("_groups/*")):
        column_group = pq.read_table(list(group_dir.glob("*.parquet"))).drop_columns(
            "_row_id"
        )
        for name in column_group.column_names:
            stored_columns[name] = (
                str(column_group[name].type),
                column_group[name].drop_null().to_pylist(),
            )
    assert stored_columns.pop("common") == ("int64", [1] * 10_000)
    assert stored_columns == {
        key: (dtype, [SAMPLE_VALUES_BY_TYPE[dtype]])
        for key, dtype in arrow_types.items()
    }

    hits_df = hit_table(workspace).read(["key9998", "common", "key5001"])
    assert to_multiset(hits_df.collect()) == {
        (1, 1.5, None): 1,
        (1, None, True): 1,
        (1, None, None): 9998,
    }


def test_preserves_wide_struct_types_and_flags_open_ended_columns(spark, workspace):
    wide_struct = {f"field{i}": i for i in range(MAX_NESTED_NAMES)}
    hits = [{"wide": wide_struct, "Wide": 1, "_row_id": "own"}]
    hits += [{"by_id": {str(i): i}} for i in range(MAX_NESTED_NAMES + 1)]
    load(spark, workspace, hits)
    table = hit_table(workspace)
    assert_rows(table.columns().filter("open_ended"), "column_name", [("by_id",)])
    hits_df = table.read(["wide", "Wide", "_row_id", "by_id"])
    projected_df = hits_df.selectExpr(
        "wide_.field1999", "Wide", "_row_id_", "by_id['5']::int"
    ).dropna("all")
    assert to_multiset(projected_df.collect()) == to_multiset(
        [(1999, 1, "own", None), (None, None, None, 5)]
    )


def test_reload_overwrites_all_column_groups_and_keeps_empty_records(spark, workspace):
    load(spark, workspace, [{"a": 1, "nested": {f"field{i}": i for i in range(100)}}])
    assert load(spark, workspace, [{}, {}]).isEmpty()
    table = hit_table(workspace)
    assert table.read([]).count() == 2 and not Path(table.path, "_groups").exists()
    with pytest.raises(KeyError, match="nested"):
        table.read(["nested"])
