"""Sheet-conforming operators and file sources on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from souqline import publish
from souqline.operators import conform
from souqline.sources import files


def test_headers_normalise_dedupe_and_drop_junk(spark):
    df = spark.createDataFrame([("a", "b", "c", "d", "e")],
                               ["Tracking \nNumber", "NAME", "NAME", "", "12.0"])
    out = conform.drop_junk_columns(conform.dedupe_headers(conform.normalize_headers(df)))
    assert out.columns == ["TRACKING NUMBER", "NAME", "NAME_1"]
    first = conform.dedupe_headers(conform.normalize_headers(df), mode="first")
    assert first.columns == ["TRACKING NUMBER", "NAME", "", "12.0"]
    assert conform.header_name(" Customer Path / Channel ", "snake") == "customer_path_channel"


def test_suffixed_header_avoids_a_name_in_use(spark):
    df = spark.createDataFrame([("a", "b", "c")], ["x", "y", "z"]).toDF("X", "X", "X_1")
    assert conform.dedupe_headers(df).columns == ["X", "X_2", "X_1"]


def test_conform_schema_pads_skips_or_raises(spark):
    df = spark.createDataFrame([("x", "1")], ["Value", "agent"])
    out = conform.conform_schema(df, ["AGENT", "AMOUNT", "STATUS"], {"AMOUNT": ["VALUE"]})
    assert out.columns == ["AGENT", "AMOUNT", "STATUS"]
    assert tuple(out.first()) == ("1", "x", None)
    assert conform.conform_schema(df, ["STATUS"], on_missing="skip") is None
    try:
        conform.conform_schema(df, ["STATUS"], on_missing="raise")
        raise AssertionError("expected an error")
    except ValueError:
        pass
    assert conform.resolve_column(df, ["amount", "value"]) == "Value"
    assert conform.resolve_column(df, ["gen"], substring=True) == "agent"


def test_union_sources_by_name(spark):
    a = spark.createDataFrame([("1", "x")], ["k", "a"])
    b = spark.createDataFrame([("2", "y"), ("2", "y")], ["k", "b"])
    out = conform.union_sources([a, None, b])
    assert sorted(map(tuple, out.collect()), key=str) == \
        sorted([("1", "x", None), ("2", None, "y"), ("2", None, "y")], key=str)


def test_require_nonblank(spark):
    df = spark.createDataFrame([("A", "n/a"), (" 0 ", "x"), ("B", None), ("AGENT", "y"),
                                (None, "z")], ["agent", "lang"])
    kept = conform.require_nonblank(df, ["agent", "lang"], header_words={"agent": "agent"})
    assert [r.agent for r in kept.collect()] == ["A", " 0 "]
    either = conform.require_nonblank(df, ["agent", "lang"], how="any")
    assert either.count() == 5


def test_presentation(spark):
    report = spark.createDataFrame([(dt.date(2026, 1, 2), "B", 1), (dt.date(2026, 1, 2), "A", 2),
                                    (dt.date(2026, 1, 3), "A", 3)], "d date, agent string, n int")
    blanked = conform.blank_repeats(report, "d", ["agent"], "shown").orderBy("d", "agent")
    assert [r.shown for r in blanked.collect()] == ["2026-01-02", "", "2026-01-03"]
    text = conform.render_text(report.withColumn("x", F.lit(None).cast("int")))
    assert tuple(text.orderBy("n").first()) == ("2026-01-02", "B", "1", "")
    stamped = conform.stamp_run(report, dt.datetime(2026, 6, 30, 4, 45), "Asia/Kolkata")
    assert tuple(stamped.first())[:2] == ("2026-06-30", "10:15")


def test_project_template(spark):
    df = spark.createDataFrame([("EM1", "A")], ["em", "name"])
    out = conform.project_template(df, [("Reference", "em"), ("Branded", F.lit("NO")),
                                        ("Customer", "name")])
    assert out.columns == ["Reference", "Branded", "Customer"]
    assert tuple(out.first()) == ("EM1", "NO", "A")


def test_scan_csv_and_preamble(spark, scratch):
    # Made-up export files for the test.
    csv_path = os.path.join(scratch, "calls.csv")
    with open(csv_path, "w") as f:
        f.write('Call ID,From,Notes\nC1,Ana (101),"two\nlines"\nC2,Bo (102),x\n')
    calls = files.scan_csv(spark, csv_path)
    assert calls.count() == 2 and calls.columns == ["Call ID", "From", "Notes"]
    report = os.path.join(scratch, "report.csv")
    with open(report, "w") as f:
        f.write("CRM EXPORT\nGenerated today\n\n\nMOBILE,AGENT_NAME\n0500000001,Ana\n\n0500000002,Bo\n")
    df = files.scan_with_preamble(spark, report, 5)
    assert df.columns == ["source_file", "line_no", "MOBILE", "AGENT_NAME"]
    assert [(r.line_no, r.MOBILE) for r in df.orderBy("line_no").collect()] == \
        [(6, "0500000001"), (8, "0500000002")]
    tagged = files.tag_lineage(files.scan_csv(spark, csv_path), r"/([a-z]+)\.csv$")
    assert {r.source_tag for r in tagged.collect()} == {"calls"}


def save_tab(root, workbook, tab, text):
    folder = os.path.join(root, f"workbook={workbook}", f"tab={tab}")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_reports_under_title_rows_keep_their_own_headers(spark, scratch):
    # Made-up exports: same columns in another order, and a cell with a line break.
    for name, text in (("a", 'Calls\n\nName,Phone\n"Ana\nB ""x""",0501\n\nBo,0502\n'),
                       ("b", "Calls\r\n\r\nPhone,Name\r\n0503,Cy")):
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = files.scan_with_preamble(spark, scratch, 3).collect()
    assert {(r.line_no, r.NAME, r.PHONE) for r in rows} == {
        (4, 'Ana\nB "x"', "0501"), (6, "Bo", "0502"), (4, "Cy", "0503")}


def test_scan_tabs_chooses_tabs(spark, scratch):
    for wb, tab in [("W1", "ANA"), ("W1", "2026-01"), ("W2", "TEAM SHEET [OLD]")]:
        save_tab(scratch, wb, tab, "Agent\nx\n")

    def tabs(**choice):
        return {r.tab for r in files.scan_tabs(spark, scratch, ["agent"], **choice).collect()}

    assert tabs() == {"ANA", "2026-01", "TEAM SHEET [OLD]"}
    assert tabs(include=["ANA"]) == {"ANA"}
    assert tabs(exclude=["TEAM SHEET [OLD]"]) == {"ANA", "2026-01"}
    assert tabs(prefix="team") == {"TEAM SHEET [OLD]"}
    assert tabs(include=[]) == set()


def test_sheet_exports_land_by_column_name(spark, scratch):
    # Made-up tabs: one in another order with repeated and blank headers, one lacking columns.
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    leads = os.path.join(root, "lead_tabs")
    save_tab(leads, "JAN", "ANA", 'DATE,AGENT,PHONE NO 1,QTY,QTY,STATUS\n'
                                  '1/1/2026,Ana,050,1,2,WON\n2/1/2026,Ana,"051\n052",3,,\n,,,,,\n')
    save_tab(leads, "FEB", "BO", 'status , ,Agent,"Phone\nNo",7\nCOLD,junk,Bo,055,junk\n')
    save_tab(leads, "FEB", "CY", "")
    save_tab(os.path.join(root, "order_tabs"), "H1", "UAE",
             'EMNUMBER,"TRACKING\nNUM",AMOUNT\nEM1,700,99\n')
    publish.sheet_exports(spark, root, out)
    got = spark.read.parquet(os.path.join(out, "leads.parquet")).orderBy("workbook", "row_seq")
    assert [(r.workbook, r.tab, r.date, r.agent, r.phone_1, r.qty_1, r.qty_2, r.status)
            for r in got.collect()] == [
        ("FEB", "BO", None, "Bo", "055", None, None, "COLD"),
        ("JAN", "ANA", "1/1/2026", "Ana", "050", "1", "2", "WON"),
        ("JAN", "ANA", "2/1/2026", "Ana", "051\n052", "3", None, None)]
    assert got.select("row_seq").distinct().count() == 3
    order = spark.read.parquet(os.path.join(out, "order_list.parquet")).first()
    assert (order.em_number, order.tracking_number, order.total) == ("EM1", "700", "99")


def test_manifest_writer_layouts(spark, sf0001, scratch):
    from souqline.plans import logistics
    out = os.path.join(scratch, "manifests")
    logistics.write_courier_manifests(spark, sf0001, out)
    lines = logistics.courier_manifests(spark, sf0001)
    for label, layout in (("ksa", logistics.KSA_LAYOUT), ("uae", logistics.UAE_LAYOUT),
                          ("gulf", logistics.GULF_LAYOUT)):
        path = os.path.join(out, label)
        if not os.path.exists(path):
            continue
        written = files.scan_csv(spark, path)
        assert written.columns[:-1] == [h for h, _ in layout]
    total = sum(files.scan_csv(spark, os.path.join(out, lab)).count()
                for lab in ("ksa", "uae", "gulf") if os.path.exists(os.path.join(out, lab)))
    assert total == lines.count()


def test_large_reports_are_read_by_several_tasks(spark, scratch):
    # Made up: cells with line breaks, quotes and commas, cut anywhere by the size of a part.
    rows = [(f"05{i:08d}", f'note {i}\nsecond line, with "quotes"' + "\n" * (i % 4), f"Ana {i}") for i in range(3000)]
    quoted = lambda cell: '"' + cell.replace('"', '""') + '"'
    os.makedirs(os.path.join(scratch, "in", "crm_reports"))
    with open(os.path.join(scratch, "in", "crm_reports", "crm_report_1.csv"), "w", newline="") as f:
        f.write("Agent report\n,,\n\n\nMOBILE,Remarks,AGENT NAME\n" + "".join(",".join(map(quoted, r)) + "\n" for r in rows) + ",Total 3000,\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(os.path.join(scratch, "in", "crm_reports")).rdd.getNumPartitions() > 5
        publish.crm_reports(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = spark.read.parquet(os.path.join(scratch, "out", "crm_export.parquet")).collect()
    assert sorted((r.mobile, r.remarks, r.agent_name) for r in got) == rows
    assert {(r.export_name, r.exported_at) for r in got} == {("crm_report_1", None)} and len({r.row_seq for r in got}) == len(rows)


def test_call_exports_become_the_calls_table(spark, sf0001, scratch):
    folder = os.path.join(scratch, "in", "call_exports")
    os.makedirs(folder)
    # Made-up calls in the phone system's export format.
    with open(os.path.join(folder, "march.csv"), "w") as f:
        f.write('Call Time,Call ID,From,To,Direction,Status,Talking,Call Activity Details\n'
                '2026-03-01 09:30:00,C1,Ana - Sales (101),+971500000001,Outbound,Answered,00:01:05,"rang\nanswered"\nsoon,C2,Bo (102),Desk (1),Internal,Busy,,\n,,,,,,,\n')
    publish.call_exports(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    got = spark.read.parquet(os.path.join(scratch, "out", "calls.parquet"))
    assert got.schema == spark.read.parquet(os.path.join(sf0001, "calls.parquet")).schema
    assert [(str(r.call_time), r.call_id, r.from_party) for r in got.orderBy("call_id").collect()] == [
        ("2026-03-01 09:30:00", "C1", "Ana - Sales (101)"), ("None", "C2", "Bo (102)")]
