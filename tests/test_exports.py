"""Flattening export elements: text as written, whole-file rejection, children."""

import datetime as dt
import tracemalloc

import pandas as pd

from bookwright.sources import exports as ex

SCHEMA = "export_file string, export_kind string, exported_at timestamp_ntz, element_pos int, payload string"
T = dt.datetime(2026, 6, 30, 6, 0)


def elements(spark):
    # Made-up export payloads for the test.
    rows = [
        ("a.json", "accounts", T, 0, '{"entity_id": "07", "name": "Ann", "columns": {"value": 1.50, '
                                     '"_custom_pooled_plan_71020": true, "top_level_owner": {"x": 1}, '
                                     '"_custom_net_worth_total_71040": 987654321.0, '
                                     '"_custom_o_flag_71050": null, "_custom_region_lead_71013": [1]}}'),
        ("a.json", "accounts", T, 0, '{"entity_id": "07", "name": "Ann", "columns": {"value": 1.50, '
                                     '"_custom_pooled_plan_71020": true, "top_level_owner": {"x": 1}, '
                                     '"_custom_net_worth_total_71040": 987654321.0, '
                                     '"_custom_o_flag_71050": null, "_custom_region_lead_71013": [1]}}'),
        ("a.json", "accounts", T, 1, '{"entity_id": 8, "name": "Bé", "columns": {"value": 1.234e+03}}'),
        ("bad.json", "accounts", T, 0, '{"entity_id": 9, "name": "C"}'),
        ("bad.json", "accounts", T, 1, '{"entity_id": 10, "name": '),
        ("h.json", "holdings", T, 0, '{"entity_id": 1, "name": "ACC-1", "children": ['
                                     '{"entity_id": 5, "name": "S1", "columns": {"shares": 2.50, "value": "NaN"}},'
                                     '{"entity_id": "6", "name": "S2", "columns": {"holding_end_date": "2026-06-30"}}]}'),
        ("h.json", "holdings", T, 1, '{"entity_id": 2, "name": "ACC-2", "children": []}'),
        ("h.json", "holdings", T, 2, '{"entity_id": 3, "name": "ACC-3"}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_accounts_text_kept_as_written(spark):
    rows = {r["element_pos"]: r for r in ex.accounts_staging_rows(elements(spark)).collect()}
    assert set(rows) == {0, 1}
    a = rows[0]
    assert (a["entity_id"], a["account_value"], a["erisa_pooled_plan"]) == ("07", "1.50", "true")
    assert a["total_net_worth"] == "987654321.0"
    assert a["relationship"] is None and a["o_account"] is None and a["market_leader"] is None
    assert rows[1]["account_value"] == "1.234e+03" and rows[1]["account_name"] == "Bé"


def test_file_with_unparsable_element_is_rejected(spark):
    parsed = ex.parse_elements(elements(spark), "accounts")
    assert [r["export_file"] for r in ex.rejected_files(parsed).collect()] == ["bad.json"]


def test_holdings_children(spark):
    rows = sorted(ex.holdings_staging_rows(elements(spark)).collect(), key=lambda r: r["child_pos"])
    assert [(r["element_pos"], r["child_pos"], r["account_number"], r["entity_id"]) for r in rows] == [
        (0, 0, "ACC-1", "5"), (0, 1, "ACC-1", "6")]
    assert rows[0]["quantity"] == "2.50" and rows[0]["notional"] == "NaN"
    assert rows[1]["as_of_date"] == "2026-06-30"


def test_inventory(spark):
    inv = {r["export_file"]: r for r in ex.file_inventory(elements(spark)).collect()}
    assert inv["a.json"]["repeated_rows"] == 1 and inv["a.json"]["elements"] == 2
    assert inv["bad.json"]["parses"] is False
    assert inv["h.json"]["children"] == 2


def test_elements_read_by_child_give_the_rows_of_whole_ones(monkeypatch):
    child = '{"entity_id": 7, "name": "S,]}", "columns": {"shares": 1.50, "value": null, "cusip": "a\\u00e9"}}'
    # Made-up elements: odd spacing, repeated keys, other types and several kinds of broken text.
    payloads = [None, "", "{}", " { } ", "[1, 2]", "3", '"x"', '{"name": "A"}', f'{{"children": [{child}], "name": 5}}',
                f' {{ "name" : "A" ,\n"children" : [ {child} , {child} ] , "x" : [[]] }} ', '{"children": [ ], "name": "B"}',
                f'{{"children": [{child}], "children": {{}}}}', f'{{"children": 1, "children": [{child}, 2, null], "name": [1]}}',
                f'{{"children": [{child}], "children": [], "name": "A", "name": "B"}}', f'{{"children": [{child},]}}',
                f'{{"children": [{child}]', f'{{"children": [{child}', f'{{"children": [{child} {child}]}}', '{"name": "A",}',
                f'{{"children": [{child}]}} x', '{"children": [NaN]}', "{name: 1}", '{"name" 1}', '{"children": [', "{", '{"a": 1, 2}',
                f'\ufeff{{"children": [{child}]}}', '{"children": [,1]}']
    whole = [list(ex._holding_rows("f", i, p)) for i, p in enumerate(payloads)]
    monkeypatch.setattr(ex, "WHOLE_CHARS", -1)
    assert [list(ex._holding_rows("f", i, p)) for i, p in enumerate(payloads)] == whole
    assert sum(rows[0][3] for rows in whole) == 12


def test_memory_of_a_large_element_is_less_than_its_text():
    child = '{"entity_id": %d, "name": "Security", "columns": {"note": "' + "x" * 2000 + '"}}'
    payload = '{"name": "A", "children": [' + ", ".join(child % i for i in range(25_000)) + "]}"
    frame = pd.DataFrame({"export_file": ["f"], "exported_at": [pd.Timestamp("2026-06-30")], "element_pos": [0],
                          "payload": [payload]})
    tracemalloc.start()
    rows = sum(len(part) for part in ex._parser("holdings")(iter([frame])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 25_001 and peak < len(payload) / 2
