"""Counts of what each accounts batch does to the master."""

from bookwright.operators import accounts as acc
from tests.compare import rows_of


def frames(spark, entities, batches):
    """A master of bare entity ids, and survivors of files f1, f2, ... with one list of ids each."""
    master = spark.createDataFrame([(e,) for e in entities], "entity_id bigint")
    rows = [(f"f{k}", e, k) for k, ids in enumerate(batches, 1) for e in ids]
    return master, spark.createDataFrame(rows, "export_file string, entity_id bigint, _k int")


def test_counts_of_hand_worked_batches(spark):
    # f1 updates 1 and 2, inserts 9 and drops 3; f2 updates 3 and 9, inserts 8 and drops 1 and 2.
    master, survivors = frames(spark, [1, 2, 3], [[1, 2, 9], [3, 9, 8]])
    found = {tuple(r) for r in acc.merge_action_counts(master, survivors).collect()}
    assert found == {("f1", "update", 2), ("f1", "insert", 1), ("f1", "deactivate", 1),
                     ("f2", "update", 2), ("f2", "insert", 1), ("f2", "deactivate", 2)}


def test_counts_equal_the_listed_actions(spark):
    # The master repeats an id and has a row without one.
    master, survivors = frames(spark, [1, 1, 2, None], [[1, 5], [5, 6, 2], [6]])
    listed = acc.merge_actions(master, survivors).groupBy("export_file", "merge_action").count().toDF(
        "export_file", "merge_action", "rows")
    columns = ["export_file", "merge_action", "rows"]
    assert sorted(rows_of(acc.merge_action_counts(master, survivors).collect(), columns)) == sorted(
        rows_of(listed.collect(), columns))


def test_no_batches_count_nothing(spark):
    master, survivors = frames(spark, [1], [])
    assert acc.merge_action_counts(master, survivors).isEmpty()
