import datetime as dt
import decimal
import os
import tempfile
import tracemalloc

import pytest
from pyspark.sql import types as T

from starforge.plans import workbook_jobs as J
from starforge.sources import workbook as W
from starforge.sources.staging import STAGING_SCHEMAS
from tests.xlsx_writer import Serial, workbook_bytes


def _folder(files: dict[str, dict]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, sheets in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(workbook_bytes(sheets))
    return folder


def test_decode_cells_types_and_gaps():
    content = workbook_bytes({"Orders": [
        ["OrderID", "ShipVia", "OrderDate", "Freight", "Flag"],
        [10248, 3, Serial(dt.datetime(1996, 7, 4, 12, 30)), decimal.Decimal("32.38"), True],
        [10249, None, None, None, False],
    ]})
    rows = list(W.decode_xlsx(content))
    assert rows[0] == ("Orders", 0, ["OrderID", "ShipVia", "OrderDate", "Freight", "Flag"])
    assert rows[1] == ("Orders", 1, ["10248", "3", "35250.520833333336", "32.38", "true"])
    assert rows[2] == ("Orders", 2, ["10249", None, None, None, "false"])


def test_route_validate_and_load(spark):
    long_path = "p" * 250
    # made up for the test: sheets with odd names, an empty sheet and a bad header
    folder = _folder({
        "a.xlsx": {" Region ": [["RegionID", "RegionDescription"], [1, "Eastern"], [2, None]],
                   "region": [["RegionID"], [3]],
                   "Orders": [["OrderID"]]},
        "b.xlsx": {"Employees": [["EmployeeID", "LastName", "PhotoPath"], [7, "Fuller", long_path]],
                   "Shippers": [["ShipperID", "Colour"], [1, "red"]],
                   "Regions": [["RegionDescription"], ["Western"]]},
    })
    cells = W.read_workbooks(spark, folder).cache()
    schemas = {t: STAGING_SCHEMAS[t] for t in ("stg_regions", "stg_orders", "stg_employees", "stg_shippers")}
    load = W.load_workbooks(cells, schemas, marks={"stg_regions": 10})
    rejects = sorted((r.sheet, r.reason) for r in load.rejects.collect())
    assert rejects == [("Orders", "empty"), ("Regions", "missing RegionID"),
                       ("Shippers", "unknown column"), ("region", "unknown sheet")]
    regions = sorted((r.raw_id, r.region_id, r.region_description) for r in load.tables["stg_regions"].collect())
    assert regions == [(11, 1, "Eastern"), (12, 2, None)]
    emp = load.tables["stg_employees"].first()
    assert emp.employee_id == 7 and emp.photo_path == "p" * 200 and emp.src_file == "b.xlsx"
    assert load.tables["stg_orders"].count() == 0
    assert isinstance(load.tables["stg_regions"].schema["region_id"].dataType, T.IntegerType)


def _checked(spark, files):
    cells = W.read_workbooks(spark, _folder(files)).cache()
    return cells, W.check_sheets(cells, STAGING_SCHEMAS).cache()


# made up for the test: one flaw per sheet
@pytest.mark.parametrize("name,rows,reason,data_rows", [
    ("orders", [["OrderID"], [1]], "unknown sheet", 1),
    ("Orders", [["OrderID"], [None], [""]], "empty", 0),
    ("Orders", [["OrderID", None, "Freight"], [1, 2, 3]], "blank header", 1),
    ("Orders", [["OrderID", "order_id"], [1, 1]], "repeated header", 1),
    ("Region", [["RegionDescription", "Colour"], ["East", "red"]], "missing RegionID", 1),
    ("Orders", [["OrderID", "RawID"], [1, 1]], "unknown column", 1),
    ("Orders", [["OrderID"], [1, "stray"], [2]], "long row", 2),
    (" Orders ", [["ORDER_ID", "Freight", None], [1, 2, None], [None, None], [2]], None, 2),
])
def test_sheet_flaws(spark, name, rows, reason, data_rows):
    _, sheets = _checked(spark, {"a.xlsx": {name: rows}})
    assert [(r.sheet, r.reason, r.data_rows) for r in sheets.collect()] == [(name, reason, data_rows)]


def test_cut_workbook_and_values_that_do_not_fit(spark):
    day = dt.datetime(2025, 5, 14, 9, 30)
    # made up for the test: text in number and date columns, a fraction in a whole-number column
    orders = [["OrderID", "OrderDate", "ShipVia", "ShipName"], [1, Serial(day), 2, "7"], ["x1", "soon", 2.5, None]]
    folder = _folder({"a.xlsx": {"Orders": orders}, "b.xlsx": {"Orders": orders}})
    with open(os.path.join(folder, "b.xlsx"), "r+b") as f:
        f.truncate(900)
    cells = W.read_workbooks(spark, folder).cache()
    sheets = W.check_sheets(cells, STAGING_SCHEMAS)
    assert sorted((r.sheet or "", r.reason) for r in sheets.collect()) == [("", "unreadable"), ("Orders", None)]
    text = W.text_in_number_cells(W.loadable_rows(cells, sheets), STAGING_SCHEMAS)
    assert sorted((r.sheet_row, r.sheet_column, r.value) for r in text.collect()) == [(3, 1, "x1"), (3, 2, "soon")]
    load = W.load_workbooks(cells, STAGING_SCHEMAS, {"stg_orders": 5}, ["stg_orders"])
    got = [(r.raw_id, r.order_id, r.order_date, r.ship_name) for r in load.tables["stg_orders"].orderBy("raw_id").collect()]
    assert got == [(6, 1, day, "7"), (7, None, None, None)]
    assert sorted((r.raw_id, r.column_name, r.value) for r in load.misfits.collect()) == [
        (7, "order_date", "soon"), (7, "order_id", "x1"), (7, "ship_via", "2.5")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_workbooks_of_the_branches(request, spark, tables):
    folder = request.getfixturevalue(tables)
    sheets = J.workbook_sheet_check(spark, folder).collect()
    assert {r.workbook_id for r in sheets} == {
        r.workbook_id for r in spark.read.parquet(f"{folder}/order_workbooks.parquet").select("workbook_id").collect()}
    report = {(r.table_name, r.status): r.row_count for r in J.workbook_staging_load(spark, folder).collect()}
    for table in ("stg_orders", "stg_order_details", "stg_customers"):
        assert report[table, "loaded"] == sum(r.data_rows for r in sheets if r.staging_table == table and not r.reason)


def test_memory_stays_flat_on_a_long_sheet():
    def peak(rows: int) -> int:
        content = workbook_bytes({"Orders": [["OrderID", "ShipName"], *([n, f"ship {n}"] for n in range(rows))]})
        tracemalloc.start()
        assert sum(1 for _ in W.decode_xlsx(content)) == rows + 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(40_000) < 2 * peak(4_000)
