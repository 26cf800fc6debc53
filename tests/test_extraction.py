"""Table, element, JSON and XML extraction on small hand-built payloads with odd cases.

All page, JSON and XML texts here are made up for the test.
"""

from pyspark.sql import functions as F

from pricelake.functions import html
from pricelake.sources import payloads as P

PAGES = [
    (1, '<html><table class="t"><tr><th>Date</th><th>Price</th></tr>'
        '<tr><td><b>05.03.2024</b></td><td>1\u00a0234,5</td></tr>'
        '<tr><td>06.03.2024</td><td><!-- -->-</td></tr></table><p>x</p>'
        '<TABLE><TR><TD>a</TD></TR><tr><td>cut'),
    (2, '<div class="grid"><div>March 5, 2024</div><div>2,050.10 / 2,061.40</div></div>'
        '<div class="row grid"><div>March 6, 2024</div><div><!-- -->2,055.00</div></div>'
        '<div class="grid"><div>trunc'),
    (3, ''),
]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "payload_id long, body string")


def test_tables_keep_complete_rows_of_every_table(spark):
    got = [(r.payload_id, r.table_pos, r.row_pos, list(r.cells), list(r.header))
           for r in P.table_rows(_pages(spark, PAGES), table_index=None).orderBy("payload_id", "table_pos",
                                                                                  "row_pos").collect()]
    assert got == [
        (1, 0, 0, ["Date", "Price"], ["Date", "Price"]),
        (1, 0, 1, ["05.03.2024", "1\u00a0234,5"], ["Date", "Price"]),
        (1, 0, 2, ["06.03.2024", "-"], ["Date", "Price"]),
        (1, 1, 0, ["a"], ["a"]),
    ]


def test_elements_by_class_in_document_order(spark):
    m = F.col("m")
    got = (_pages(spark, PAGES)
           .select("payload_id", F.posexplode(html.elements(F.col("body"), "div", "grid")).alias("pos", "m"))
           .select("payload_id", "pos", F.transform(html.child_elements(m), html.markup_text).alias("children"))
           .orderBy("payload_id", "pos").collect())
    assert [(r.payload_id, r.pos, list(r.children)) for r in got] == [
        (2, 0, ["March 5, 2024", "2,050.10 / 2,061.40"]),
        (2, 1, ["March 6, 2024", "2,055.00"]),
    ]


def test_json_records_from_every_array_shape(spark):
    bodies = [(1, '[{"d":"2024-03-05","v":[1.5,2]},{"d":"2024-03-06","v":[]}]'),
              (2, '{"data":{"prices":[{"a":1},{"a":2}]}}'),
              (3, '{"data":{"spotPrices":[]}}'),
              (4, '{"data":{"prices":[{"a":1}'),
              (5, '')]
    got = [(r.payload_id, r.elem_pos, r.elem)
           for r in P.json_records(_pages(spark, bodies)).orderBy("payload_id", "elem_pos").collect()]
    assert got == [(1, 0, '{"d":"2024-03-05","v":[1.5,2]}'), (1, 1, '{"d":"2024-03-06","v":[]}'),
                   (2, 0, '{"a":1}'), (2, 1, '{"a":2}')]


def test_xml_records_attributes_and_children_as_text(spark):
    bodies = [(1, '<ValCurs Date="05.03.2024"><Record Date="05.03.2024" Id="R01235"><Nominal>1</Nominal>'
                  '<Value>90,5</Value></Record><Record Date="05.03.2024" Id="R01239"><Nominal>10</Nominal>'
                  '<Value>98,1</Value><VunitRate>9,81</VunitRate></Record></ValCurs>'),
              (2, '<ValCurs><Record Date="x" Id="y"><Value>1</Val'),
              (3, '<Metall><Record Date="05.03.2024" Code="1"><Buy>6 100,5</Buy><Sell>6 200,5</Sell></Record>'
                  '</Metall>')]
    got = [tuple(r) for r in P.xml_records(_pages(spark, bodies)).orderBy("payload_id", "rec_pos").collect()]
    assert got == [
        (1, 0, "05.03.2024", "R01235", "1", "90,5", None, None, None, None),
        (1, 1, "05.03.2024", "R01239", "10", "98,1", "9,81", None, None, None),
        (3, 0, "05.03.2024", None, None, None, None, "1", "6 100,5", "6 200,5"),
    ]


def test_header_row_and_skipped_rows(spark):
    page = [(1, "<table><tr><td>Prices</td></tr><tr><th>Date</th><th>Value</th></tr>"
                "<tr><td>05.03.2024</td><td>1</td></tr></table>")]
    got = P.table_rows(_pages(spark, page), header_row=1, skip_rows=2).collect()
    assert [(r.row_pos, list(r.header), list(r.cells)) for r in got] == [(2, ["Date", "Value"], ["05.03.2024", "1"])]


def test_element_attribute(spark):
    page = [(1, '<ul><li class="m"><a class="m" href="/copper">Cu</a></li>'
                "<a class='m' data-x=\"1\" href='/zinc'>Zn</a><a class=\"m\">none</a></ul>")]
    got = (_pages(spark, page)
           .select(F.posexplode(html.elements(F.col("body"), "a", "m")).alias("pos", "m"))
           .select("pos", html.markup_text(F.col("m")).alias("text"),
                   html.element_attribute(F.col("m"), "href").alias("href"))
           .orderBy("pos").collect())
    assert [(r.text, r.href) for r in got] == [("Cu", "/copper"), ("Zn", "/zinc"), ("none", None)]


def test_json_records_at_a_path(spark):
    bodies = [(1, '{"data":{"prices":[{"a":1}],"other":[{"b":2},{"b":3}]}}'), (2, '[1,2]')]
    got = [(r.payload_id, r.elem) for r in P.json_records(_pages(spark, bodies), "$.data.other")
           .orderBy("payload_id", "elem_pos").collect()]
    assert got == [(1, '{"b":2}'), (1, '{"b":3}')]
    top = [(r.payload_id, r.elem) for r in P.json_records(_pages(spark, bodies), "$").collect()]
    assert top == [(2, "1"), (2, "2")]


def test_xml_rows_with_any_row_tag(spark):
    bodies = [(1, '<Metall><Item Date="05.03.2024" Code="2"><Sell>85,10</Sell></Item>'
                  '<Item Date="06.03.2024" Code="3"></Item></Metall>'),
              (2, "<Metall><Item Date="), (3, "   ")]
    got = [tuple(r) for r in P.xml_rows(_pages(spark, bodies), "Item", ("Date", "Code"), ("Sell",))
           .orderBy("payload_id", "rec_pos").collect()]
    assert got == [(1, 0, "05.03.2024", "2", "85,10"), (1, 1, "06.03.2024", "3", None)]


def test_long_and_nested_elements(spark):
    from pricelake.functions import html

    long = "<div class='grid'>" + "<b>x</b>" * 50_000 + "</div>"
    nested = '<div class="grid a">out <div class="grid">in <div>deep</div></div> end</div><div class="gridlock">no</div>'
    table = spark.createDataFrame([(1, long), (2, nested), (3, '<div class="grid">cut <div>')], "id long, body string")
    found = {r.id: r.t for r in table.select("id", F.transform(html.elements(F.col("body"), "div", "grid"), html.markup_text).alias("t")).collect()}
    assert found == {1: ["x" * 50_000], 2: ["out in deep end", "in deep"], 3: []}


def test_tables_inside_cells_belong_to_the_cell(spark):
    from pricelake.functions import html

    page = ("<table><tr><th>a<th>b</tr><tr><td>x <table><tr><td>in</td></tr></table> y</td><td> next </td></tr>"
            "<!-- <tr><td>no</td></tr> --><tr></tr><TR><td>last</td></TR></table><p><table><tr><td>1</td><td>2</td></tr><tr><td>cut")
    (row,) = _pages(spark, [(1, page)]).select(html.nested_tables(F.col("body")).alias("t")).collect()
    assert row.t == [[["a", "b"], ["x in y", "next"], [], ["last"]], [["1", "2"]]]


def test_elements_at_any_depth_with_all_children(spark):
    from pricelake.functions import html

    deep = "<div class='m'>" + "<div>" * 200 + "core" + "</div>" * 200 + "<p>one</p><br><div>a<div>b</div>c</div><script>if (1 < 2) '</div>'</script></div>"
    m = html.elements(F.col("body"), "div", "m")
    found = (_pages(spark, [(1, deep), (2, None), (3, "</div><div class=m>")]).select("payload_id", F.explode(m).alias("m"))
             .select("payload_id", F.transform(html.child_elements(F.col("m")), html.markup_text).alias("c")).collect())
    assert [(r.payload_id, r.c) for r in found] == [(1, ["core", "one", "", "abc", "if (1 '"])]


def test_every_page_of_a_long_list_keeps_its_own_tables(spark):
    pages = [(k, f"<table><tr><td>{k}</td></tr></table>") for k in range(2 * html.PAGES_AT_ONCE + 3)]
    rows = _pages(spark, pages).coalesce(1).select("payload_id", html.nested_tables(F.col("body")).alias("t")).collect()
    assert {r.payload_id: r.t for r in rows} == {k: [[[str(k)]]] for k, _ in pages}
