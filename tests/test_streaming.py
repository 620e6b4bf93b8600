"""The streaming load and the streams over the sales table, on small invented extract files."""

from __future__ import annotations

import os
import uuid

import pytest

from tidecast.operators.windows import gold_features
from tidecast.sinks import tables
from tidecast.streaming import features as SF
from tidecast.streaming import ingest as I

HEADER = "year,date,unit,store,direction,product,sales,sales_qty"
FIRST = [HEADER, "2021,2021-01-01,U1,S1,D1,P1,10.50,1", "2021,2021-01-01,U1,S2,D1,P2,20.00,2", "2021,2021-01-02,U1,S1,D1,P1,42.00,4"]
# a late duplicate of an earlier line, which must count, and a return with a negative quantity
SECOND = [HEADER, "2021,2021-01-01,U1,S1,D1,P1,10.50,1", "2021,2021-01-03,U2,S3,D2,P1,-10.50,-1"]
# reordered columns, one more column, a bad year, a line with a field too many, a blank line and a store code with zeros
THIRD = ["date,store,year,unit,product,direction,sales_qty,sales,channel", "2021-01-03,007,20x1,U1,P9,D1,2,5.0,web",
         '2021-01-04,S1,2021,U1,"P, long name",D1,1,1.0,', "", "2021-01-04,S1,2021,U1,P1,D1,1,1.0,phone,extra"]


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def place(spark):
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "") + f"/stream-test-{uuid.uuid4().hex}"
    table = f"{root}/sales"
    empty = spark.createDataFrame([], I.sales_table_schema())
    I.create_sales_table(empty, table)
    return root, f"{root}/landing", table


def totals(df):
    return sorted((r.date, r.grouped_sales) for r in df.collect())


def run_all(spark, root, landing, table, run_id):
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=run_id)
    SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", features_path=f"{root}/features")
    SF.deliver_rows(spark, table, f"{root}/delivered", f"{root}/ck/deliver")


def test_incremental_loads_and_features(spark, place):
    root, landing, table = place
    write(f"{landing}/a", "first.csv", FIRST)
    run_all(spark, root, landing, table, 1)
    assert I.read_sales_table(spark, table).count() == 3
    feats = tables.read_snapshot(spark, f"{root}/features").orderBy("date").collect()
    assert [(r.grouped_sales, r.rolling_5days_sales, r.lagged_cum_sales) for r in feats] == [(3, 3, 0), (4, 7, 0)]

    run_all(spark, root, landing, table, 2)  # nothing new
    assert I.read_sales_table(spark, table).count() == 3

    write(f"{landing}/b", "second.csv", SECOND)
    run_all(spark, root, landing, table, 3)
    rows = I.read_sales_table(spark, table)
    assert rows.count() == 5
    feats = tables.read_snapshot(spark, f"{root}/features").orderBy("date").collect()
    assert [(r.grouped_sales, r.rolling_5days_sales, r.lagged_cum_sales) for r in feats] == [(4, 4, 0), (4, 8, 0), (-1, 7, 0)]
    batch = gold_features(rows)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, tables.read_snapshot(spark, f"{root}/features").collect()))
    assert sorted(r.load_run for r in rows.collect()) == [1, 1, 1, 3, 3]
    delivered = tables.read_append_table(spark, f"{root}/delivered")
    assert sorted(map(tuple, delivered.collect())) == sorted(map(tuple, rows.collect()))


def test_replayed_batch_writes_nothing_twice(spark, place):
    root, landing, table = place
    write(f"{landing}/a", "first.csv", FIRST)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    # forget that batch 0 finished, as if the run died right after writing its output
    os.remove(f"{root}/ck/load/commits/0")
    if os.path.exists(f"{root}/ck/load/commits/.0.crc"):
        os.remove(f"{root}/ck/load/commits/.0.crc")
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    assert I.read_sales_table(spark, table).count() == 3


def test_schema_widens_and_fields_bind_by_name(spark, place):
    root, landing, table = place
    write(f"{landing}/a", "first.csv", FIRST)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    write(f"{landing}/c", "third.csv", THIRD)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=2)
    rows = I.read_sales_table(spark, table)
    assert rows.columns[-1] == "channel"
    got = {(r.store, r.product): r for r in rows.collect()}
    assert got[("S1", "P1")].channel is None  # loaded before the column existed
    odd = got[("007", "P9")]
    assert (odd.year, odd.sales_qty, odd.sales, odd.channel) == (None, 2, 5.0, "web")
    assert odd._rescued_data == '{"year":"20x1"}'
    assert got[("S1", "P, long name")].channel is None
    extra = [r for r in rows.collect() if r._rescued_data and "_corrupt_record" in r._rescued_data]
    assert len(extra) == 1 and extra[0].channel == "phone"
    assert rows.count() == 6


def test_update_mode_totals_by_store_equal_batch(spark, place):
    root, landing, table = place
    for i, lines in enumerate([FIRST, SECOND, FIRST]):
        write(f"{landing}/{i}", f"f{i}.csv", lines)
        I.ingest(spark, landing, table, f"{root}/ck/load", run_id=i)
        SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", ["store"], "update", f"{root}/features")
        rows = I.read_sales_table(spark, table)
        want = sorted(map(tuple, gold_features(rows, ["store"]).collect()), key=str)
        got = sorted(map(tuple, tables.read_snapshot(spark, f"{root}/features").select(
            "store", "date", "grouped_sales", "rolling_5days_sales", "lagged_cum_sales").collect()), key=str)
        assert got == want


def test_a_stream_keeps_no_more_state_stores_than_its_cores_need(spark, place):
    root, landing, table = place
    write(landing, "f.csv", FIRST)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
        SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", ["store"], "update")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    stores = [name for name in os.listdir(f"{root}/ck/totals/state/0") if name.isdigit()]
    assert len(stores) == 2 * spark.sparkContext.defaultParallelism
    assert tables.read_snapshot(spark, f"{root}/totals").count() == 3


def test_a_load_of_many_files_lists_them_in_few_tasks(spark, place):
    root, landing, table = place
    for n in range(40):
        write(f"{landing}/{n % 3}", f"{n}.csv", FIRST)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=2)
    assert I.read_sales_table(spark, table).count() == 40 * 3
    assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) <= 2 * spark.sparkContext.defaultParallelism


def test_sql_over_a_stream_of_the_table(spark, place):
    from tidecast.streaming.sql import sql_over_stream

    root, landing, table = place
    write(f"{landing}/a", "first.csv", FIRST)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    totals = sql_over_stream(tables.stream_append_table(spark, table), "sales_stream",
                             "SELECT date, sum(sales_qty) AS grouped_sales FROM sales_stream GROUP BY date")
    assert totals.isStreaming
    name = f"totals_{uuid.uuid4().hex[:8]}"
    q = totals.writeStream.outputMode("complete").format("memory").queryName(name).start()
    q.processAllAvailable()
    q.stop()
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(__import__("datetime").date(2021, 1, 1), 3),
                                                                   (__import__("datetime").date(2021, 1, 2), 4)]


def test_semicolon_separated_extracts(spark, place):
    from tidecast.sources.landing import read_landing_as_strings

    root, landing, table = place
    write(f"{landing}/s", "semi.csv", ["year;date;store;product", '2021;2021-01-01;007;"P; with semicolon"'])
    rows = read_landing_as_strings(spark, landing, sep=";").collect()
    assert [(r.year, r.store, r.product) for r in rows] == [("2021", "007", "P; with semicolon")]


def test_extracts_without_a_header_or_with_another_spelling(spark, place):
    root, landing, table = place
    write(f"{landing}/a", "upper.csv", [HEADER.upper(), *FIRST[1:]])
    write(f"{landing}/a", "bare.csv", SECOND[1:])
    write(f"{landing}/a", "mixed.csv", ["Store,Date,SALES_QTY,Region", "007,2021-01-05,3,north"])
    write(f"{landing}/a", "odd.csv", ["not a table at all", "", "x"])
    write(f"{landing}/a", "empty.csv", [])
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    rows = I.read_sales_table(spark, table)
    assert rows.columns == [*I.BASE_COLUMNS, "region"]
    named = {}
    for r in rows.collect():
        named.setdefault(r.source_file.rsplit("/", 1)[1], []).append((r.year, str(r.date), r.store, r["product"], r.sales_qty, r.region))
    assert sorted(named["upper.csv"]) == [(2021, "2021-01-01", "S1", "P1", 1, None), (2021, "2021-01-01", "S2", "P2", 2, None), (2021, "2021-01-02", "S1", "P1", 4, None)]
    assert sorted(named["bare.csv"]) == [(2021, "2021-01-01", "S1", "P1", 1, None), (2021, "2021-01-03", "S3", "P1", -1, None)]
    assert named["mixed.csv"] == [(None, "2021-01-05", "007", None, 3, "north")]
    assert len(named["odd.csv"]) == 2 and "empty.csv" not in named


def test_archive_by_sql(spark, place):
    from tidecast.streaming.sql import archive_by_sql

    root, landing, _ = place
    archive = f"{root}/archive"

    def run(**options):
        archive_by_sql(spark, landing, archive, f"{root}/ck/archive", **options)
        return tables.read_append_table(spark, archive)

    write(f"{landing}/a", "first.csv", FIRST)
    assert run().count() == 3
    assert run().count() == 3
    write(f"{landing}/b", "third.csv", THIRD)
    rows = run()
    assert rows.columns == [*HEADER.split(","), "ingestion_date", "ingestion_file", "channel"]
    assert sorted((r.year, r.store, r.channel or "") for r in rows.collect()) == [
        ("2021", "S1", ""), ("2021", "S1", ""), ("2021", "S1", ""), ("2021", "S1", "phone"), ("2021", "S2", ""), ("20x1", "007", "web")]
    assert {r.ingestion_file.rsplit("/", 1)[1] for r in rows.collect()} == {"first.csv", "third.csv"}
    write(f"{landing}/c", "second.csv", SECOND)
    assert run(query="SELECT upper(store) AS store FROM lines WHERE sales_qty < 0", view="lines").count() == 7


def test_hints_on_any_column_convert_or_rescue(spark, place):
    from tidecast.sources.landing import read_with_hints

    _, landing, _ = place
    write(f"{landing}/h", "h.csv", [HEADER, "2021,2021-01-01,U,7,D,P,n/a,3.7", "20x1,2021-02-30,U,x,D,P,1e2,", "2021,2021-01-01,U,7,D,P,1,2,3"])
    rows = read_with_hints(spark, landing, "year INT, date DATE, sales DOUBLE, sales_qty DOUBLE, store BIGINT, unit STRING, gone INT").collect()
    got = sorted(((r.year, r.sales, r.sales_qty, r.store, r.unit, r.gone, r._rescued_data) for r in rows), key=str)
    assert got == [
        (2021, 1.0, 2.0, 7, "U", None, '{"_corrupt_record":"2021,2021-01-01,U,7,D,P,1,2,3"}'),
        (2021, None, 3.7, 7, "U", None, '{"sales":"n/a"}'),
        (None, 100.0, None, None, "U", None, '{"year":"20x1","date":"2021-02-30","store":"x"}'),
    ]


def test_untouched_series_keep_their_files(spark, place):
    root, landing, table = place

    def load(n, lines):
        write(f"{landing}/{n}", f"f{n}.csv", [HEADER, *lines])
        I.ingest(spark, landing, table, f"{root}/ck/load", run_id=n)
        SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", ["store"], "update", f"{root}/features")
        return [{r.store: r.file for r in tables.read_snapshot(spark, f"{root}/{t}").selectExpr("store", "input_file_name() as file").collect()} for t in ("totals", "features")]

    first = load(1, [f"2021,2021-01-0{d},U,S{i},D,P,1,{i}" for i in range(40) for d in (1, 2)])
    second = load(2, ["2021,2020-12-31,U,S7,D,P,1,5", "2021,2021-01-01,U,S7,D,P,1,5"])
    for old, new in zip(first, second):
        moved = {store for store in new if new[store] != old[store]}
        assert "S7" in moved and len(moved) < 10
        assert all(old[store] == old["S7"] for store in moved)
    rows = I.read_sales_table(spark, table)
    got = tables.read_snapshot(spark, f"{root}/features")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, gold_features(rows, ["store"]).select(got.columns).collect()))


def test_a_missing_version_is_an_error_and_loses_nothing(spark, place):
    root, landing, table = place
    write(f"{landing}/a", "first.csv", FIRST)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=1)
    SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", ["store"], "update")
    os.rename(f"{root}/totals", f"{root}/mislaid")
    write(f"{landing}/b", "second.csv", SECOND)
    I.ingest(spark, landing, table, f"{root}/ck/load", run_id=2)
    with pytest.raises(Exception, match="is missing"):
        SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", ["store"], "update")
    os.rename(f"{root}/mislaid", f"{root}/totals")
    SF.refresh_totals(spark, table, f"{root}/totals", f"{root}/ck/totals", ["store"], "update")
    want = I.read_sales_table(spark, table).groupBy("store", "date").sum("sales_qty")
    assert sorted(map(tuple, tables.read_snapshot(spark, f"{root}/totals").collect())) == sorted(map(tuple, want.collect()))


def test_of_two_writers_the_later_takes_the_next_version(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    tables.replace_table(spark.range(1), path)
    # the other writer has committed since this one looked at the table
    look, stale = tables.latest_version, iter([0])
    monkeypatch.setattr(tables, "latest_version", lambda *args: next(stale, look(*args)))
    assert tables.replace_table(spark.range(2), path) == 2
    assert [tables.read_snapshot(spark, path, v).count() for v in (1, 2)] == [1, 2]


def test_renaming_never_replaces_a_folder(spark, tmp_path):
    from tidecast.sinks import fs

    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / name).write_text(name)
    assert not fs.rename(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert sorted(p.name for p in (tmp_path / "b").iterdir()) == ["b"]
    assert fs.rename(spark, str(tmp_path / "a"), str(tmp_path / "c"))
    assert [p.name for p in (tmp_path / "c").iterdir()] == ["a"]
