from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from garoa.sources.keyed import insert_if_absent, upsert
from garoa.sources.table import Layout, Warehouse
from tests.support import at, make_failing_df, make_df, collect_sorted_tuples

NOTE_COLUMNS = {"city": "string", "at": "timestamp", "note": "string"}
NOTES = Layout(
    "notes",
    {"id": "bigint", **NOTE_COLUMNS},
    ("city", "at"),
    dated_by="at",
    numbered=True,
)

MONDAY = at("2018-11-05 23:59:59")
TUESDAY = at("2018-11-06")


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, NOTE_COLUMNS, [dict(zip(NOTE_COLUMNS, row)) for row in rows]
    )


@pytest.fixture
def table(warehouse, notes):
    notes_table = warehouse.table(NOTES)
    notes_table.append(notes(("a", MONDAY, "old"), (None, TUESDAY, "old")), "first")
    return notes_table


def get_input_files(table):
    return set(table.read().inputFiles())


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table(NOTES).read()
    assert dict(df.dtypes) == NOTES.columns
    assert df.isEmpty()


def test_reopened_table_has_same_version_and_rows(spark, warehouse, table, notes):
    for i in range(4):
        table.append(notes(("b", None, str(i))))
    reopened_table = Warehouse(spark, warehouse.root.path).table(NOTES)
    assert reopened_table.latest().number == 5
    assert collect_sorted_tuples(reopened_table.read()) == collect_sorted_tuples(
        table.read()
    )


def test_version_file_size_does_not_grow_with_history(table, notes):
    for version in range(2, 10):
        table.append(notes(("b", None, "new")), f"load-{version}")
    versions_dir = Path(table.location.path, "versions")
    sizes = [(versions_dir / f"{version}.json").stat().st_size for version in (3, 9)]
    assert sizes[1] < 1.05 * sizes[0]
    assert table.version(9) == table.latest() and len(table.version(7).labels) == 7


def test_generated_id_range_is_proportional_to_row_count(spark, warehouse):
    table = warehouse.table(
        Layout("numbers", {"id": "bigint", "n": "bigint"}, numbered=True)
    )
    table.append(spark.range(2000, numPartitions=20).toDF("n"))
    assert (
        table.read().select("id").distinct().count()
        == 2000
        < table.highest_id()
        < 64 * 2000
    )


def test_tables_are_readable_by_name_and_as_sql_views(spark, warehouse, table):
    assert warehouse.register_views() == ["notes"]
    assert (
        collect_sorted_tuples(spark.table("notes"))
        == collect_sorted_tuples(warehouse.read("notes"))
        == collect_sorted_tuples(table.read())
    )
    with pytest.raises(FileNotFoundError, match="Table absent"):
        warehouse.read("absent")


def test_append_with_committed_label_is_skipped(table, notes):
    table.append(notes(("b", MONDAY, "new")), "first")
    assert table.read().count() == 2


def test_append_reports_unknown_column_and_writes_nothing(table, notes):
    with pytest.raises(ValueError, match=r"rain\.1h"):
        table.append(notes(("b", MONDAY, "new")).withColumn("rain.1h", lit(1)))
    assert table.latest().number == 1
    assert not table.superseded_folders()


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(table, notes, write):
    rows_before = collect_sorted_tuples(table.read())
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, write)(
            make_failing_df(notes(("a", MONDAY, "new"))), label="second"
        )
    assert collect_sorted_tuples(table.read()) == rows_before
    assert not table.has("second")


def test_overwrite_from_same_table_retains_superseded_files(table):
    original_df = table.read()
    table.overwrite(original_df.withColumn("note", lit("new")))
    assert collect_sorted_tuples(table.read(), "note") == [("new",), ("new",)]
    assert (
        collect_sorted_tuples(original_df, "note")
        == collect_sorted_tuples(table.written_by("first"), "note")
        == [("old",)] * 2
    )
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True,
        True,
    ]


def test_appended_since_distinguishes_appends_from_overwrites(table, notes):
    table.append(notes(("b", MONDAY, "new")))
    assert collect_sorted_tuples(table.appended_since(1), "city") == [("b",)]
    table.overwrite(table.read())
    assert table.appended_since(1) is None


def test_add_columns_evolves_schema_without_rewriting_files(table, notes):
    files_before = get_input_files(table)
    table.add_columns({"rain": "double"})
    table.append(notes(("b", MONDAY, "new")).withColumn("rain", lit(0.5)))
    assert files_before < get_input_files(table)
    assert collect_sorted_tuples(table.read(), "city", "rain") == [
        ("a", None),
        ("b", 0.5),
        (None, None),
    ]
    with pytest.raises(ValueError, match="rain"):
        table.add_columns({"rain": "string"})


def test_upsert_preserves_ids_and_unaffected_partitions(table, notes):
    ids_before = dict(collect_sorted_tuples(table.read(), "city", "id"))
    monday_files = {path for path in get_input_files(table) if "2018-11-05" in path}
    upsert(table, notes((None, TUESDAY, None), ("b", TUESDAY, "new")))

    assert collect_sorted_tuples(table.read(), "city", "note") == [
        ("a", "old"),
        ("b", "new"),
        (None, None),
    ]
    ids_after = dict(collect_sorted_tuples(table.read(), "city", "id"))
    assert ids_after.pop("b") > max(ids_before.values())
    assert ids_after == ids_before
    assert monday_files and monday_files < get_input_files(table)


def test_highest_id_is_preserved_by_writes_without_inserts(table, notes):
    table.append(notes(("b", None, "new")))
    max_id = table.highest_id()
    upsert(table, notes(("a", MONDAY, "changed")))
    table.append(notes())
    assert (
        table.highest_id()
        == max_id
        == max(collect_sorted_tuples(table.read(), "id"))[0]
    )


def test_upsert_rejects_duplicate_keys(table, notes):
    rows_before = collect_sorted_tuples(table.read())
    with pytest.raises(PySparkException, match="have a key twice"):
        upsert(table, notes((None, MONDAY, "one"), (None, MONDAY, "two")))
    assert collect_sorted_tuples(table.read()) == rows_before


def test_upsert_supports_conditional_updates(table, notes):
    source_df = notes(
        ("a", MONDAY, "aaa"), (None, TUESDAY, "zzz"), ("b", MONDAY, "aaa")
    )
    upsert(table, source_df, only_if=col("new.note") > col("old.note"))
    assert collect_sorted_tuples(table.read(), "city", "note") == [
        ("a", "old"),
        ("b", "aaa"),
        (None, "zzz"),
    ]


def test_insert_if_absent_skips_existing_keys(table, notes):
    for note in ("new", "newer"):
        insert_if_absent(table, notes((None, TUESDAY, note), ("a", None, note)))
    assert collect_sorted_tuples(table.read(), "city", "note") == [
        ("a", "new"),
        ("a", "old"),
        (None, "old"),
    ]
