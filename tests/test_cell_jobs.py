"""Cell, record and archived-layout jobs on small stored tables with known results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.plans import feed_jobs, payload_jobs
from pricelake.sources import feeds, payloads
from pricelake.tables import CODE_MAP, FEED_PAYLOADS

SETTLEMENT = ("<table><tr><td>date</td><td>cash</td><td>3m</td><td>stock</td></tr>"
              "<tr><td>05. March 2024</td><td>8,400.50</td><td>8,500</td><td>1,200</td></tr>"
              "<tr><td>date</td><td>cash</td><td>3m</td><td>stock</td></tr>"
              "<tr><td>06. March 2024</td><td>-</td><td>8,510</td><td>-</td></tr></table>")
GRID = "".join(f'<div class="grid"><div>{d}</div><div>{g}</div><div>1 / 2</div><div>3 / 4</div><div>5 / 6</div></div>'
               for d, g in (("h", "h"), ("h", "h"), ("h", "h"), ("March 5, 2024", "2,100.5<!-- --> / 2,101"), ("March 6, 2024", "2,110")))
SUMMARY_PAGE = "<table><tr><td><b>1&nbsp;234</b><!-- x --></td></tr></table>"
XML = ('<Records><Record Date="05.03.2024" Id="R1"><Nominal>10</Nominal><Value>91,5</Value></Record>'
       '<Record Date="06.03.2024" Id="R9"><Nominal>1</Nominal><Value>7,25</Value></Record></Records>')
SPOT = '{"data": [{"name": "1# Cu", "middle": "71230", "unit": "t"}, {"name": "Al", "middle": "1", "unit": "t"}]}'


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [("cash_settlement", "cu", "text/html", SETTLEMENT), ("fix_grid", None, "text/html", GRID),
            ("fx_table", "USD", "text/html", SUMMARY_PAGE), ("fx_xml", None, "application/xml", XML),
            ("spot_snapshot", None, "application/json", SPOT), ("cash_settlement", "al", "text/html", "")]
    spark.createDataFrame([(k, feed, hint, dt.datetime(2024, 3, 7), 1, kind, body) for k, (feed, hint, kind, body) in enumerate(rows)],
                          FEED_PAYLOADS).write.parquet(f"{folder}/feed_payloads.parquet")
    spark.createDataFrame([("R1", "fx", "USD")], CODE_MAP).write.parquet(f"{folder}/code_map.parquet")
    return str(folder)


def test_sessions_of_grid_cells(spark, stored):
    found = {(r.row_pos, r.col_pos): (r.am, r.pm, r.last) for r in payload_jobs.pick_session(spark, stored).collect()}
    assert found[0, 1] == ("2,100.5", "2,101", "2,101") and found[0, 2] == ("1", "2", "2")
    assert found[1, 1][0] == found[1, 1][2] == "2,110" and len(found) == 8


def test_header_rows_are_dropped_with_positions_kept(spark, stored):
    found = [(r.row_pos, r.cells[0]) for r in payload_jobs.drop_header_rows(spark, stored).orderBy("row_pos").collect()]
    assert found == [(1, "05. March 2024"), (3, "06. March 2024")]


def test_codes_are_decoded_and_unknown_ones_kept(spark, stored):
    found = {(r.code, r.name) for r in payload_jobs.decode_ids(spark, stored).collect()}
    assert found == {("R1", "USD"), ("R9", "R9")}


def test_cells_tables_elements_and_records(spark, stored):
    clean = {r.clean for r in payload_jobs.clean_cells(spark, stored).where("payload_id = 2").collect()}
    assert len(clean) == 1 and "<" not in clean.pop()
    rows = payload_jobs.extract_html_tables(spark, stored).where("payload_id = 0").orderBy("row_pos").collect()
    assert [len(r.cells) for r in rows] == [4] * 4 and rows[1].cells[1] == "8,400.50"
    grids = payload_jobs.extract_elements(spark, stored).orderBy("elem_pos").collect()
    assert [r.elem_pos for r in grids] == list(range(5)) and grids[3].children[0] == "March 5, 2024" and len(grids[3].children) == 5
    assert payload_jobs.extract_xml_records(spark, stored).count() == 2
    assert payload_jobs.extract_json_records(spark, stored).count() == 2


def test_a_page_with_only_dashes_is_no_reject(spark, stored):
    found = {r.payload_id: r.reason for r in feed_jobs.payload_quarantine(spark, stored).collect()}
    assert found.get(5) == "empty" and 0 not in found


def test_embedded_json_in_any_quotes(spark):
    body = ("<script type=\"application/json\">{\"a\": 1}</script><script type='application/ld+json'>[1</script>"
            "<script type=\"text/javascript\">{}</script>")
    pages = spark.createDataFrame([(1, body)], "payload_id long, body string")
    found = payloads.embedded_json(pages).orderBy("script_pos").collect()
    assert [(r.json, r.valid) for r in found] == [('{"a": 1}', True), ("[1", False)]


def test_summary_lines_break_at_line_tags(spark):
    block = f'<div class="{feeds.SUMMARY_BLOCK}">Copper<br>9,000<br/>+5<br>USD\nZinc\n<b>2,500</b>\n-1\nUSD</div>'
    table = spark.createDataFrame([(1, block)], "payload_id long, body string")
    found = [list(r.tokens) for r in feeds.summary_records(table, 4).orderBy("rec_pos").collect()]
    assert found == [["Copper", "9,000", "+5", "USD"], ["Zinc", "2,500", "-1", "USD"]]


def test_empty_bodies_give_no_rows(spark, stored):
    empty = spark.read.schema(FEED_PAYLOADS).parquet(f"{stored}/feed_payloads.parquet").withColumn("body", F.lit(""))
    assert all(parser(empty).count() == 0 for parser in (feeds.cash_settlement, feeds.fix_grid, feeds.fx_table))
