import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_table_df, log_row, collect_sorted_rows
from webtally.operators.components import connected_components
from webtally.operators.joins import salted_lookup, prefilter, sparse_lookup
from webtally.operators.median import exact_median
from webtally.operators.running import with_running_columns
from webtally.operators.upsert import upsert
from webtally.session import create_local_dataframe
from webtally.sources import key_ranges


@pytest.mark.parametrize("block_width", [None, 1, 7, 1_000])
def test_running_columns_match_single_window_per_key(spark, block_width):
    rng = random.Random(0)
    keys = ["hot"] * 60 + [None] * 30 + [f"cold {i}" for i in range(60)]
    rows = [
        (rng.choice(keys), step, rng.choice([None, None, -1, 5])) for step in range(600)
    ]
    df = create_local_dataframe(spark, rows, "key string, step int, value bigint")
    step, value = F.col("step"), F.col("value")
    block = F.floor(step / block_width) if block_width else None
    result_df = with_running_columns(
        df,
        ["key"],
        ["step"],
        totals={"sum": value},
        latest={"last": value},
        following={"next": step},
        block=block,
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_cols = [F.sum(value), F.last(value, ignorenulls=True), F.lead("step")]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select("*", *[column.over(window) for column in expected_cols])
    )


def test_running_totals_continue_from_initial_values(spark):
    df = create_local_dataframe(
        spark,
        [*[("a", step) for step in range(1, 9)], ("b", 1), ("c", 1)],
        "key string, step int",
    )
    initial_df = create_local_dataframe(
        spark, [("a", 2**40), ("c", 7), ("idle", 5)], "key string, seen bigint"
    )
    result_df = with_running_columns(
        df, ["key"], ["step"], totals={"seen": F.lit(1)}, opening=initial_df
    )
    assert collect_sorted_rows(result_df) == [
        *[("a", step, 2**40 + step) for step in range(1, 9)],
        ("b", 1, 1),
        ("c", 1, 8),
    ]


def test_running_columns_distribute_hot_key_with_identical_timestamps(spark):
    name = F.concat(
        F.lpad(F.col("id").cast("string"), 6, "0"), F.md5(F.col("id").cast("string"))
    ).alias("name")
    df = spark.range(200_000).select(
        "id", F.lit("hot").alias("key"), F.timestamp_micros(F.lit(1)).alias("at"), name
    )
    numbered_df = with_running_columns(
        df, ["key"], ["at", "name"], totals={"number": F.lit(1)}
    )
    by_partition = numbered_df.withColumn("task", F.spark_partition_id()).groupBy(
        "task"
    )
    correct_counts = [
        row.right
        for row in by_partition.agg(
            F.count_if(F.col("number") == F.col("id") + 1).alias("right")
        ).collect()
    ]
    assert sum(correct_counts) == 200_000
    assert max(correct_counts) < 160_000


def test_median_is_exact(spark):
    rng = random.Random(0)
    samples = {
        size or None: [rng.randrange(-50, 50) for _ in range(size + 1)]
        for size in range(40)
    }
    df = create_local_dataframe(
        spark,
        [(key, value) for key in samples for value in samples[key]],
        "key int, value bigint",
    )
    medians = dict(exact_median(df, ["key"], "value", block_width=10).collect())
    assert medians == {
        key: statistics.median(values) for key, values in samples.items()
    }


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, broadcast_threshold
):
    broadcast_threshold(-1)
    key = F.when(F.col("id") % 10 == 0, F.col("id"))
    df = spark.range(300_000).select(
        "id", key.alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("bulk")
    )
    lookup_df = create_local_dataframe(
        spark, [(None, "hot"), (10, "cold"), (11, "unused")], "key bigint, name string"
    )

    joined_df = salted_lookup(df, lookup_df, ["key"], spread_by="id").withColumn(
        "task", F.spark_partition_id()
    )
    sizes = (
        joined_df.groupBy("name", "task")
        .agg(F.count_if(F.col("bulk") != "").alias("size"))
        .collect()
    )

    totals = {
        name: sum(row.size for row in sizes if row.name == name) for name, _, _ in sizes
    }
    assert totals == {"hot": 270_000, "cold": 1, None: 29_999}
    assert max(row.size for row in sizes) < 0.8 * totals["hot"]


@pytest.mark.parametrize("threshold", [100, -1])
def test_prefilter_reduces_rows_without_shuffle(spark, broadcast_threshold, threshold):
    broadcast_threshold(threshold)
    assert collect_sorted_rows(
        prefilter(spark.range(1_000), spark.range(5, 8), "id")
    ) == [(5,), (6,), (7,)]

    filtered_df = prefilter(spark.range(500_000), spark.range(0, 500_000, 100), "id")
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert filtered_df.filter("id % 100 = 0").count() == 5_000
    assert filtered_df.count() < 5_500
    assert prefilter(spark.range(1_000), spark.range(0), "id").isEmpty()


def test_sparse_lookup_is_null_safe_left_join(spark, broadcast_threshold):
    broadcast_threshold(-1)
    df = create_local_dataframe(spark, [(None,), (1,), (1,), (2,)], "key bigint")
    lookup_df = create_local_dataframe(
        spark, [(None, "none"), (1, "one"), (3, "unused")], "key bigint, name string"
    )
    joined_rows = sparse_lookup(df, lookup_df, ["key"]).orderBy("key").collect()
    assert joined_rows == [(None, "none"), (1, "one"), (1, "one"), (2, None)]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(100, leaf) for leaf in range(101, 200)],
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    components_df = connected_components(
        create_local_dataframe(
            spark, [*edges, *edges[:5], (0, 0)], "node int, other int"
        )
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "nodes") == [
        (list(range(*bounds)),) for bounds in [(0, 100), (100, 200), (200, 203)]
    ]


def test_upsert_increments_overwrites_and_preserves_other_values(spark):
    target_df = create_local_dataframe(
        spark,
        [(1, 10, 5), (2, None, None), (3, None, 7), (4, 1, 1)],
        "key int, pv bigint, uv bigint",
    )
    updates = [(1, 2, None), (2, 3, None), (4, 1, 100), (5, 4, None)]
    updates = create_local_dataframe(
        spark, updates, "key int, more bigint, fresh bigint"
    )
    result_df = upsert(
        target_df, updates, ["key"], add={"pv": "more"}, overwrite={"pv": "fresh"}
    )
    assert collect_sorted_rows(result_df) == [
        (1, 12, 5),
        (2, 3, None),
        (3, None, 7),
        (4, 101, 1),
        (5, 4, 0),
    ]


def test_salts_are_parsed_from_list_or_generated_from_range():
    assert key_ranges.parse_salts(" 00,0a,00\n") == ["00", "0a"]
    assert key_ranges.generate_salts("8", "11", 10) == ["08", "09", "10", "11"]
    assert key_ranges.generate_salts("e", "f", 16) == ["e", "f"]
    with pytest.raises(ValueError, match="radix"):
        key_ranges.generate_salts("0", "7", 8)


def test_key_ranges_are_start_inclusive_and_end_exclusive(spark):
    row_keys = [
        "0a|1|x",
        "0a|2",
        "0a|2|x",
        "0a|3",
        "0a|3|x",
        "0A|2|x",
        "0b|2|x",
        "f|2|x",
    ]
    df = create_table_df(
        spark, "log_rows", [log_row(0, row_key=key) for key in row_keys]
    )
    result_df = key_ranges.scan_ranges(df, "2", "3", ["0a", "f"])
    assert collect_sorted_rows(result_df, "row_key", "salt") == [
        ("0a|2", "0a"),
        ("0a|2|x", "0a"),
        ("f|2|x", "f"),
    ]
    assert key_ranges.scan_ranges(df, "2", "3", None).count() == len(row_keys)
