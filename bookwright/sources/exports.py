"""Flatten raw JSON export files of the portfolio system into text staging rows.

``export_elements`` holds one row per element of a file's top-level
``data.attributes.total.children`` array, the element as JSON text.  Staging
keeps every field as text exactly as written: a string gives its text, a
number its literal (``1.50`` stays ``1.50``), ``true``/``false`` give
``'true'``/``'false'``; null, missing, object or array give NULL.

Spark's JSON functions re-print numbers (``1.50`` becomes ``1.5`` and
``987654321.0`` becomes ``9.87654321E8``), so the per-element parse is a small
``mapInPandas`` helper using Python's strict JSON parser with number tokens
kept as text.  Everything else is Spark: exact repeats are dropped, the parsed
elements are written once, and a file with any element that fails to parse is
rejected whole, by a join with the small table of files.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.session import written

# Ship the parse helpers with each task by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Staging column <- key under the element's "columns" object, for accounts exports.
ACCOUNT_FIELDS = [
    ("account_number", "_custom_acct_no_71002"),
    ("relationship", "top_level_owner"),
    ("inception_date", "inception_event_date"),
    ("registration", "_custom_reg_type_71003"),
    ("account_value", "value"),
    ("senior_advisor", "_custom_lead_advisor_71010"),
    ("senior_manager_1", "_custom_wealth_mgr_a_71011"),
    ("senior_manager_2", "_custom_wealth_mgr_b_71012"),
    ("market_leader", "_custom_region_lead_71013"),
    ("pcs", "_custom_pcs_71014"),
    ("financial_service", "financial_service"),
    ("erisa_pooled_plan", "_custom_pooled_plan_71020"),
    ("discretionary", "_custom_discretionary_71021"),
    ("risk_profile", "_custom_risk_band_71030"),
    ("risk_profile_date", "_custom_risk_band_date_71031"),
    ("total_net_worth", "_custom_net_worth_total_71040"),
    ("liquid_net_worth", "_custom_net_worth_liquid_71041"),
    ("o_account", "_custom_o_flag_71050"),
]

# Staging column <- key under a security's "columns" object, for holdings exports.
HOLDING_FIELDS = [
    ("as_of_date", "holding_end_date"),
    ("cusip", "cusip"),
    ("symbol", "_custom_ticker_81001"),
    ("asset_class", "_custom_asset_class_81002"),
    ("strategy", "_custom_strategy_81003"),
    ("quantity", "shares"),
    ("price", "price_per_share"),
    ("notional", "value"),
    ("purchase_date", "purchase_date"),
]

ACCOUNT_COLUMNS = ["entity_id", "account_name"] + [c for c, _ in ACCOUNT_FIELDS]
HOLDING_COLUMNS = ["entity_id", "as_of_date", "account_number", "security_name", "cusip", "symbol",
                   "asset_class", "strategy", "quantity", "price", "notional", "purchase_date"]

FLUSH_ROWS = 20_000
#: Elements of more characters are read a child at a time: their objects would take many times their text.
WHOLE_CHARS = 1 << 20
_PARSED_BASE = "export_file string, exported_at timestamp_ntz, element_pos int, child_pos int, ok boolean, n_children int"


class _RawNumber(str):
    """A JSON number token kept exactly as written."""


def _reject_constant(token: str):
    raise ValueError(f"not valid JSON: {token}")


_SPACE = re.compile(r"[ \t\n\r]*")


def _loads(text: str):
    return json.loads(text, parse_float=_RawNumber, parse_int=_RawNumber, parse_constant=_reject_constant)


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_RawNumber, parse_int=_RawNumber, parse_constant=_reject_constant)


def _after_space(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _array_values(text: str, at: int) -> Iterator[tuple]:
    """The values of the array at ``at``, which is not empty, each with the position after its comma or bracket."""
    decoder, mark = _decoder(), ","
    while mark == ",":
        value, at = decoder.raw_decode(text, _after_space(text, at + 1))
        at = _after_space(text, at)
        mark = text[at:at + 1]
        if mark not in (",", "]"):
            raise ValueError(f"not valid JSON at {at}")
        yield value, at + 1


def _outline(text: str) -> tuple[str | None, int, int]:
    """An element's name, how many children it has and where their array starts, keeping one child at a time."""
    name, n_children, start = None, 0, 0
    at = _after_space(text, 0)
    first = _after_space(text, at + 1)
    if text[at:at + 1] != "{" or text[first:first + 1] == "}":
        _loads(text)
        return name, n_children, start
    decoder, mark = _decoder(), ","
    while mark == ",":
        at = _after_space(text, at + 1)
        if text[at:at + 1] != '"':
            raise ValueError(f"not valid JSON at {at}")
        key, at = decoder.raw_decode(text, at)
        at = _after_space(text, at)
        if text[at:at + 1] != ":":
            raise ValueError(f"not valid JSON at {at}")
        at = _after_space(text, at + 1)
        first = _after_space(text, at + 1)
        if key == "children" and text[at:at + 1] == "[" and text[first:first + 1] != "]":
            n_children, start = 0, at
            for _, at in _array_values(text, start):
                n_children += 1
        else:
            value, at = decoder.raw_decode(text, at)
            if key == "children":
                n_children = 0
            elif key == "name":
                name = _text(value)
        at = _after_space(text, at)
        mark = text[at:at + 1]
    if mark != "}" or _after_space(text, at + 1) < len(text):
        raise ValueError(f"not valid JSON at {at}")
    return name, n_children, start


def _text(value) -> str | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _field(obj, key: str) -> str | None:
    return _text(obj.get(key)) if isinstance(obj, dict) else None


def _columns(obj) -> dict:
    cols = obj.get("columns") if isinstance(obj, dict) else None
    return cols if isinstance(cols, dict) else {}


def _account_rows(file: str, pos: int, payload: str):
    try:
        el = _loads(payload)
    except (ValueError, TypeError):
        return [(file, pos, None, False, None) + (None,) * len(ACCOUNT_COLUMNS)]
    cols = _columns(el)
    values = [_field(el, "entity_id"), _field(el, "name")] + [_text(cols.get(k)) for _, k in ACCOUNT_FIELDS]
    return [(file, pos, None, True, None, *values)]


def _holding_rows(file: str, pos: int, payload: str):
    try:
        if payload is None or len(payload) <= WHOLE_CHARS:
            el = _loads(payload)
            children = el.get("children") if isinstance(el, dict) else None
            children = children if isinstance(children, list) else []
            account, n_children = _field(el, "name"), len(children)
        else:
            account, n_children, start = _outline(payload)
            children = (child for child, _ in _array_values(payload, start)) if n_children else ()
    except (ValueError, TypeError):
        yield (file, pos, None, False, None) + (None,) * len(HOLDING_COLUMNS)
        return
    yield (file, pos, None, True, n_children) + (None,) * len(HOLDING_COLUMNS)
    for i, child in enumerate(children):
        cols = _columns(child)
        values = {c: _text(cols.get(k)) for c, k in HOLDING_FIELDS}
        values.update(entity_id=_field(child, "entity_id"), account_number=account,
                      security_name=_field(child, "name"))
        yield (file, pos, i, True, None, *[values[c] for c in HOLDING_COLUMNS])


def _parser(kind: str):
    make_rows = _account_rows if kind == "accounts" else _holding_rows
    names = ["export_file", "element_pos", "child_pos", "ok", "n_children"] + (
        ACCOUNT_COLUMNS if kind == "accounts" else HOLDING_COLUMNS)

    def frame_of(out, arrival):
        frame = pd.DataFrame(out, columns=names)
        frame.insert(1, "exported_at", [arrival.get((f, p)) for f, p in zip(frame["export_file"], frame["element_pos"])])
        frame["element_pos"] = frame["element_pos"].astype("int32")
        frame["child_pos"] = frame["child_pos"].astype("Int32")
        frame["n_children"] = frame["n_children"].astype("Int32")
        frame["ok"] = frame["ok"].astype(bool)
        return frame

    def parse(batches):
        # Output is flushed in bounded chunks, so one very large element (an omnibus
        # account with many securities) never builds one huge frame.
        for pdf in batches:
            arrival = dict(zip(zip(pdf["export_file"], pdf["element_pos"]), pdf["exported_at"]))
            out = []
            for f, p, text in zip(pdf["export_file"], pdf["element_pos"], pdf["payload"]):
                for row in make_rows(f, int(p), text):
                    out.append(row)
                    if len(out) >= FLUSH_ROWS:
                        yield frame_of(out, arrival)
                        out = []
            if out:
                yield frame_of(out, arrival)

    return parse


KINDS = ("accounts", "holdings")


def parsed_schema(kind: str) -> str:
    cols = ACCOUNT_COLUMNS if kind == "accounts" else HOLDING_COLUMNS
    return _PARSED_BASE + "".join(f", {c} string" for c in cols)


def distinct_elements(elements: DataFrame, kind: str) -> DataFrame:
    """Export rows of one kind, exact repeats counted once."""
    return elements.filter(F.col("export_kind") == kind).dropDuplicates()


def parse_elements(elements: DataFrame, kind: str) -> DataFrame:
    """One row per element (``child_pos`` NULL, with ``ok`` and ``n_children``) and,
    for holdings, one row per child security."""
    src = distinct_elements(elements, kind).select("export_file", "exported_at", "element_pos", "payload")
    return src.mapInPandas(_parser(kind), parsed_schema(kind))


def file_validity(parsed: DataFrame) -> DataFrame:
    """Per file: whether every element parsed (aggregated per file, combined map-side)."""
    return parsed.filter(F.col("child_pos").isNull()).groupBy("export_file").agg(
        F.bool_and("ok").alias("parses"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one element that is not valid JSON; reported, never loaded."""
    return file_validity(parsed).filter(~F.col("parses")).select("export_file")


def landed_files(parsed: DataFrame, kind: str) -> DataFrame:
    """One row per delivery of a file: the rows it holds, its broken elements, and where its row numbers start.

    ``parses`` is false for every delivery of a file that has a broken element in any of them.
    Row numbers rise by arrival, file, element and child; the table has a row per
    delivery only, so ordering it is cheap, and the rows themselves are never sorted.
    """
    rows = F.lit(1) if kind == "accounts" else F.coalesce("n_children", F.lit(0))
    deliveries = parsed.filter(F.col("child_pos").isNull()).groupBy("export_file", "exported_at").agg(
        F.sum(rows).cast("bigint").alias("n_rows"), F.count_if(~F.col("ok")).alias("bad_elements"),
        (F.max("element_pos") + 1).cast("bigint").alias("_elements"),
        F.greatest(F.max(rows), F.lit(1)).cast("bigint").alias("children"))
    deliveries = deliveries.withColumn(
        "parses", F.sum("bad_elements").over(Window.partitionBy("export_file")) == 0)
    before = Window.orderBy(F.col("exported_at").asc_nulls_last(), "export_file").rowsBetween(
        Window.unboundedPreceding, -1)
    width = F.when(F.col("parses"), F.col("_elements") * F.col("children")).otherwise(0)
    return deliveries.withColumn("first_row", F.coalesce(F.sum(width).over(before), F.lit(0))).drop("_elements")


def staging_rows(parsed: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """The text rows of the files that parse, with ``row_no`` in order of arrival.

    ``files`` is the written result of :func:`landed_files`: the planner knows its size, so
    it is broadcast and no row is shuffled by its file.
    """
    has_row = F.col("child_pos").isNull() if kind == "accounts" else F.col("child_pos").isNotNull()
    good = files.filter("parses").select(F.col("export_file").alias("_file"), F.col("exported_at").alias("_at"),
                                         "first_row", "children")
    j = parsed.filter(has_row).join(
        good, (F.col("export_file") == F.col("_file")) & F.col("exported_at").eqNullSafe(F.col("_at")))
    row_no = F.col("first_row") + F.col("element_pos") * F.col("children") + F.coalesce("child_pos", F.lit(0))
    columns = ACCOUNT_COLUMNS if kind == "accounts" else HOLDING_COLUMNS
    return j.select("export_file", "element_pos", "child_pos", *columns, "exported_at", row_no.alias("row_no"))


def read_once(elements: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """The parsed elements of one kind and their :func:`landed_files`, each computed once and written down."""
    parsed = written(parse_elements(elements, kind), f"{kind}-parsed")
    return parsed, written(landed_files(parsed, kind), f"{kind}-files")


def accounts_staging_rows(elements: DataFrame) -> DataFrame:
    """Text staging rows of parseable accounts files, one per element."""
    return staging_rows(*read_once(elements, "accounts"), "accounts").select(
        "export_file", "element_pos", *ACCOUNT_COLUMNS)


def holdings_staging_rows(elements: DataFrame) -> DataFrame:
    """Text staging rows of parseable holdings files, one per child security."""
    return staging_rows(*read_once(elements, "holdings"), "holdings").select(
        "export_file", "element_pos", "child_pos", *HOLDING_COLUMNS)


def import_report(files: DataFrame, kind: str) -> DataFrame:
    """Per file of one kind: imported or rejected, the rows it appends, and its broken elements."""
    per_file = files.groupBy("export_file").agg(
        F.bool_and("parses").alias("_good"), F.sum("n_rows").alias("_rows"), F.sum("bad_elements").alias("bad_elements"))
    return per_file.select(
        F.lit(kind).alias("export_kind"), "export_file",
        F.when(F.col("_good"), "imported").otherwise("rejected").alias("status"),
        F.when(F.col("_good"), F.col("_rows")).otherwise(0).cast("bigint").alias("rows_appended"), "bad_elements")


def pending_rows(parsed: DataFrame, files: DataFrame, kind: str, last_id: Column, user: str) -> DataFrame:
    """New staging rows of one kind, pending, with ids above ``last_id`` in order of arrival.

    Accounts rows keep their position in the file, which decides between repeated accounts.
    """
    columns = ["element_pos", *ACCOUNT_COLUMNS] if kind == "accounts" else HOLDING_COLUMNS
    return staging_rows(parsed, files, kind).select(
        (F.coalesce(last_id, F.lit(0)) + 1 + F.col("row_no")).cast("bigint").alias("row_id"), *columns,
        F.col("export_file").alias("import_file"), F.lit(None).cast("string").alias("row_status"),
        F.col("exported_at").alias("created_at"), F.lit(user).alias("created_by"),
        F.col("exported_at").alias("modified_at"), F.lit(user).alias("modified_by"), F.lit(True).alias("active"))


def with_imported_holdings(staging: DataFrame, elements: DataFrame, user: str) -> DataFrame:
    """Holdings staging with the rows of all landed export files appended, as pending and active."""
    added = pending_rows(*read_once(elements, "holdings"), "holdings", staging.agg(F.max("row_id")).scalar(), user)
    return staging.unionByName(added.select(*staging.columns))


def file_arrival(elements: DataFrame, kind: str) -> DataFrame:
    """Per file of one kind: its earliest ``exported_at`` (the batch order)."""
    return elements.filter(F.col("export_kind") == kind).groupBy("export_file").agg(
        F.min("exported_at").alias("exported_at"))


def file_inventory(elements: DataFrame) -> DataFrame:
    """Per landed file: kind, first arrival, rows, elements, repeats, parse status and children."""
    base = elements.groupBy("export_file").agg(
        F.first("export_kind").alias("export_kind"),
        F.min("exported_at").alias("exported_at"),
        F.count("*").alias("delivered_rows"),
        F.countDistinct("element_pos").alias("elements"),
    )
    distinct_rows = elements.dropDuplicates()
    per_kind = []
    for kind in ("accounts", "holdings"):
        parsed = distinct_rows.filter(F.col("export_kind") == kind).select(
            "export_file", "exported_at", "element_pos", "payload").mapInPandas(_parser(kind), parsed_schema(kind))
        per_kind.append(parsed.filter(F.col("child_pos").isNull()).select(
            "export_file", "ok", F.when(F.lit(kind == "holdings"), F.col("n_children")).alias("n_children")))
    parsed_all = per_kind[0].unionByName(per_kind[1])
    stats = parsed_all.groupBy("export_file").agg(
        F.count("*").alias("_distinct"),
        F.bool_and("ok").alias("parses"),
        F.sum("n_children").alias("_children"),
    )
    j = base.join(stats, "export_file", "left")
    return j.select(
        "export_file", "export_kind", "exported_at", "delivered_rows", "elements",
        (F.col("delivered_rows") - F.coalesce("_distinct", F.lit(0))).alias("repeated_rows"),
        F.coalesce("parses", F.lit(True)).alias("parses"),
        F.when((F.col("export_kind") == "holdings") & F.coalesce("parses", F.lit(True)),
               F.coalesce("_children", F.lit(0))).cast("bigint").alias("children"),
    )
