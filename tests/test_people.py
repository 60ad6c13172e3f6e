import datetime as dt
import os

from lodestar.operators.history import value_periods
from lodestar.plans import people
from lodestar.plans.people import people_lines
from lodestar.sources import keyed

PEOPLE = "id bigint, name string, birth_date timestamp"
CHANGES = "change_seq bigint, id bigint, name string, changed_at timestamp"
T0 = dt.datetime(2016, 6, 1)


def test_upsert_latest_change_wins_and_absent_columns_stay(spark):
    people = spark.createDataFrame([(1, "Ann", dt.datetime(1980, 1, 2)), (2, "Bob", None), (3, "Cy", T0)], PEOPLE)
    changes = spark.createDataFrame([
        (10, 1, "Anne", T0), (11, 1, None, T0 + dt.timedelta(hours=1)),
        (12, 2, "Bobby", T0), (13, 2, " BOB ", T0),  # tie on time: the greater sequence wins
        (14, 4, "Dee", T0),
    ], CHANGES)
    once = keyed.keyed_upsert(people, changes.select("id", "name", "changed_at", "change_seq"), ["id"],
                              ["changed_at", "change_seq"])
    got = {r.id: (r.name, r.birth_date) for r in once.collect()}
    assert got == {1: (None, dt.datetime(1980, 1, 2)), 2: (" BOB ", None), 3: ("Cy", T0), 4: ("Dee", None)}
    twice = keyed.keyed_upsert(once, changes.select("id", "name", "changed_at", "change_seq"), ["id"],
                               ["changed_at", "change_seq"])
    assert {r.id: (r.name, r.birth_date) for r in twice.collect()} == got


def test_keyed_scan_predicate_and_projection(spark):
    people = spark.createDataFrame([(1, "Ann", None), (2, "ann", None), (3, None, None)], PEOPLE)
    assert [r.id for r in keyed.keyed_scan(people, people.name == "Ann", ["id"]).collect()] == [1]


def test_people_lines(spark):
    people = spark.createDataFrame([(1, "Ann", dt.datetime(1980, 1, 2, 3, 4, 5)), (2, None, None)], PEOPLE)
    got = [r.value for r in people_lines(people).orderBy("id").collect()]
    assert got == ["{id: 1, name: Ann, birth_date: 1980-01-02T03:04:05Z}", "{id: 2, name: null, birth_date: null}"]


def test_keyed_append_and_read_resolve_the_latest_write(spark, scratch):
    path = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    keyed.keyed_append(first, path, stamp=1)
    keyed.keyed_append(spark.createDataFrame([(2, "c")], "k bigint, v string"), path, stamp=2)
    keyed.keyed_append(spark.createDataFrame([(2, "c")], "k bigint, v string"), path, stamp=2)
    assert sorted(tuple(r) for r in keyed.keyed_read(spark, path, ["k"]).collect()) == [(1, "a"), (2, "c")]


def test_read_keyed_table_and_scan(spark, scratch):
    path = f"{scratch}/people"
    spark.createDataFrame([(1, "Ann", None), (2, "Bo", None)], PEOPLE).write.parquet(path)
    table = keyed.read_keyed_table(spark, path)
    assert [r.id for r in keyed.keyed_scan(table, table.name == "Bo", ["id"]).collect()] == [2]


def test_name_history_and_its_laws(spark):
    day = [dt.datetime(2016, 6, d) for d in range(1, 7)]
    table = spark.createDataFrame([(1, "Ann"), (2, None), (3, "Cy")], "id bigint, name string")
    changes = spark.createDataFrame([
        (1, 1, "Ann", day[0]), (2, 1, "Bea", day[1]), (4, 1, "Ann", day[2]), (3, 1, "lost", day[2]), (5, 2, None, day[0]),
        (6, 9, "New", day[3]), (7, 9, None, day[4]), (8, 9, None, day[5])], "change_seq bigint, id bigint, name string, changed_at timestamp")
    got = sorted((tuple(r) for r in value_periods(table, changes, "id", "name", "changed_at", "change_seq").collect()), key=repr)
    assert got == sorted([(1, "Ann", None, day[1]), (1, "Bea", day[1], day[2]), (1, "Ann", day[2], None), (2, None, None, None),
                          (3, "Cy", None, None), (9, "New", day[3], day[4]), (9, None, day[4], None)], key=repr)


def test_open_periods_hold_the_names_after_all_changes(spark, data_root):
    tables = os.path.join(data_root, "odd")
    now = {(r.id, r.name) for r in people.people_history(spark, tables).where("valid_to IS NULL").collect()}
    assert now == {(r.id, r.name) for r in people.people_upsert(spark, tables).collect()}


def test_lookup_by_name(spark, scratch):
    rows = [(1, "Anna"), (2, "anna"), (3, "Anna "), (4, None), (5, "Bo")]
    spark.createDataFrame(rows, "id bigint, name string").write.parquet(os.path.join(scratch, "people.parquet"))
    assert [r.id for r in people.people_by_name(spark, scratch).collect()] == [1]
    assert [r.id for r in people.people_by_name(spark, scratch, "Bo").collect()] == [5]
