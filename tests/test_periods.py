"""Tables that share unchanged months between versions, and digests that lead to a difference."""

from pyspark.sql import functions as F
from ledgerline.sources.manifest import changed_ranges, digest_tree
from ledgerline.sources.periods import NO_MONTH, MonthTable

SCHEMA = "id string, month int, amount int"
ROWS = [("a", 202401, 1), ("b", 202401, 2), ("c", 202402, 3), ("c", 202402, 3), ("d", None, 4), (None, 202403, None)]


def contents(df):
    return sorted(map(repr, df.collect()))


def test_only_changed_months_are_written(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    table = MonthTable(spark, str(tmp_path), "month", df.schema)
    assert table.read().count() == 0
    assert table.publish(df) == [NO_MONTH, 202401, 202402, 202403]
    assert table.publish(df.repartition(3)) == []
    assert contents(table.read()) == contents(df)
    fewer = spark.createDataFrame([r for r in ROWS if r[1] != 202403][:3] + ROWS[4:5] + [("e", 202405, 9)], SCHEMA)
    assert table.publish(fewer) == [202402, 202405]  # a repeated row is gone from one, and one is new
    assert contents(table.read()) == contents(fewer)
    assert table.publish(df.limit(0)) == [] and table.read().count() == 0


def test_differing_row_is_traced_to_its_range(spark):
    def tree(rows):
        return digest_tree(spark.createDataFrame(rows, SCHEMA), F.col("month"), "id", ranges=4)

    base = [(f"k{i}", 202401 + i % 3, i) for i in range(60)] + ROWS
    same = tree(base[::-1])
    assert changed_ranges(tree(base), same).count() == 0
    assert same.filter("depth = 0").first().row_count == len(base)
    assert same.filter("depth = 1 and month is null".replace("month", "period")).first().row_count == 1
    other = [("k7", r[1], -1) if r[0] == "k7" else r for r in base]
    (found,) = changed_ranges(same, tree(other)).collect()
    assert found.period == 202402 and found.old_rows == found.new_rows > 0
    (lost,) = changed_ranges(same, tree([r for r in base if r[0] != "d"])).collect()
    assert (lost.period, lost.old_rows, lost.new_rows) == (None, 1, 0)
