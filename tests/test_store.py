"""Test atomic commits, compaction and lookups in the table store."""

import re
import shutil

import pytest

from propensity.sources.store import KeyedTable, AppendOnlyTable, Store
from tests.comparison import assert_same_rows
from tests.plan_rules import largest_partition_share, get_query_plan

SCHEMA = "key int, value string"
TABLES = {
    "latest": KeyedTable(["key"]),
    "log": AppendOnlyTable("key", spread_by="value"),
}


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that reopens the same store to simulate a new run."""
    return lambda: Store(spark, str(tmp_path), TABLES, compact_after=3)


@pytest.fixture
def put(frame, open_store):
    def commit(*rows):
        with open_store().commit() as write:
            write("latest", frame(rows, SCHEMA))
            write("log", frame(rows, SCHEMA))

    return commit


def test_compaction_preserves_upserts_and_appends(open_store, put, tmp_path_factory):
    expected_latest, expected_log = {}, []
    for version in range(8):
        rows = (
            [] if version == 5 else [(version % 3, f"v{version}"), (10 + version, None)]
        )
        put(*rows)
        expected_latest.update(rows)
        expected_log += rows
        assert_same_rows(open_store().read("latest"), expected_latest.items())
    store = open_store()
    assert store.version == 7
    assert_same_rows(store.read("log"), expected_log)

    # The store must remain fully readable without its superseded paths.
    superseded = store.superseded_paths()
    assert len(superseded) == 6 * 3 + 2
    vacuumed_dir = shutil.copytree(
        store.folder,
        tmp_path_factory.mktemp("lean") / "store",
        ignore=lambda folder, names: [
            name for name in names if f"{folder}/{name}" in superseded
        ],
    )
    vacuumed_store = Store(store.spark, str(vacuumed_dir), TABLES)
    assert vacuumed_store.version == 7
    assert_same_rows(vacuumed_store.read("latest"), expected_latest.items())
    assert_same_rows(vacuumed_store.read("log"), expected_log)


def test_interrupted_commit_leaves_table_unchanged(frame, open_store, put):
    put((1, "old"))
    with pytest.raises(KeyboardInterrupt), open_store().commit() as write:
        write("latest", frame([(1, "lost")], SCHEMA))
        raise KeyboardInterrupt
    assert_same_rows(open_store().read("latest"), [(1, "old")])
    put((2, "next"))
    assert_same_rows(open_store().read("latest"), [(1, "old"), (2, "next")])


def test_reads_use_snapshot_isolation(open_store, put):
    put((1, "old"))
    snapshot_df = open_store().read("latest")
    put((1, "new"))
    assert_same_rows(snapshot_df, [(1, "old")])


def test_rejects_invalid_reads_and_commits(frame, open_store, put):
    with pytest.raises(LookupError):
        open_store().read("latest")
    with pytest.raises(ValueError, match="must write"), open_store().commit() as write:
        write("log", frame([], SCHEMA))
    with pytest.raises(
        RuntimeError, match="Another job"
    ), open_store().commit() as write:
        write("log", frame([], SCHEMA))
        write("latest", frame([], SCHEMA))
        put((1, "from elsewhere"))
    with pytest.raises(ValueError, match="already"), open_store().commit(version=0):
        pass


def _assert_snapshots_are_not_shuffled(df):
    """Assert that the plan has no exchange between a bucketed scan and the join above it."""
    nodes = re.findall("Join|Exchange|Bucketed: true", get_query_plan(df, "simple"))
    assert {
        parent for parent, node in zip(nodes, nodes[1:]) if node == "Bucketed: true"
    } == {"Join"}


def test_reads_and_lookups_do_not_shuffle_snapshots(
    frame, open_store, put, as_if_large, configure
):
    rows = [(key, "old") for key in range(100)]
    put(*rows)
    configure("spark.sql.shuffle.partitions", 12)
    for key in range(4):
        put((key, "new"))
    latest_df = open_store().read("latest")
    assert_same_rows(latest_df, [(key, "new") for key in range(4)] + rows[4:])
    matched_df = open_store().lookup(
        "log", frame([(0,), (3,), (3,), (50,), (None,)], "key int")
    )
    assert_same_rows(
        matched_df, [(0, "old"), (0, "new"), (3, "old"), (3, "new"), (50, "old")]
    )
    _assert_snapshots_are_not_shuffled(latest_df)
    _assert_snapshots_are_not_shuffled(matched_df)


def test_hot_key_lookup_returns_all_rows_without_skew(
    spark, frame, tmp_path, as_if_large
):
    df = spark.range(6_000).selectExpr(
        "int(if(id % 3 = 0, 0, id)) AS key", "string(id) AS value"
    )
    store = Store(spark, str(tmp_path), {"log": TABLES["log"]})
    with store.commit() as write:
        write("log", df)
    matched_df = store.lookup("log", frame([(0,), (1,)], "key int"))
    assert_same_rows(matched_df, df.where("key < 2"))
    assert largest_partition_share(matched_df) < 0.3


def test_lookup_finds_hot_keys_across_snapshots_with_or_without_salt_metadata(
    spark, frame, tmp_path, as_if_large, configure
):
    tables = {"log": TABLES["log"]}
    store = Store(spark, str(tmp_path / "listed"), tables, compact_after=1)
    hot_keys = [[0, 1], [1, 2, None]]
    batches = [[(key, str(n)) for key in keys for n in range(100)] for keys in hot_keys]
    for batch in batches:
        with store.commit() as write:
            write("log", frame(batch, SCHEMA))
        configure("spark.sql.shuffle.partitions", 1)
    shutil.copytree(
        store.folder, tmp_path / "unlisted", ignore=shutil.ignore_patterns("_salts")
    )
    keys_df = frame([(1,), (2,), (None,)], "key int")
    expected = [row for batch in batches for row in batch if row[0] in (1, 2)]
    for name in ("listed", "unlisted"):
        assert_same_rows(
            Store(spark, str(tmp_path / name), tables).lookup("log", keys_df), expected
        )


def test_append_only_compaction_writes_only_new_rows(spark, put, tmp_path):
    for key in range(7):
        put((key, "row"))
    snapshots = sorted(tmp_path.glob("log/*-snapshot-*"))
    assert [spark.read.parquet(str(path)).count() for path in snapshots] == [1, 3, 3]
    assert spark.catalog.listTables() == []
