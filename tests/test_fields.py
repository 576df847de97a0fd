import datetime as dt

import pytest

from deskbook.operators import fields as C
from deskbook.plans import fields as P
from tests.oracle import assert_same, duck

CASES = [
    (P.field_definition_checks, P.FIELD_DEFINITION_CHECKS_SQL, False),
    (P.field_definition_list, P.FIELD_DEFINITION_LIST_SQL, True),
    (P.field_value_text, P.FIELD_VALUE_TEXT_SQL, False),
    (P.field_value_checks, P.FIELD_VALUE_CHECKS_SQL, False),
    (P.field_value_row_checks, P.FIELD_VALUE_ROW_CHECKS_SQL, False),
    (P.entity_field_values, P.ENTITY_FIELD_VALUES_SQL, False),
    (P.field_usage, P.FIELD_USAGE_SQL, False),
    (P.field_unique_breaches, P.FIELD_UNIQUE_BREACHES_SQL, False),
    (P.field_value_upsert, P.FIELD_VALUE_UPSERT_SQL, False),
    (P.field_value_purge, P.FIELD_VALUE_PURGE_SQL, False),
    (P.export_field_definitions_csv, P.EXPORT_FIELD_DEFINITIONS_CSV_SQL, True),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_fields_match_sql(spark, request, which, job, sql, ordered):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql, ordered=ordered)


def test_wide_has_one_column_per_field(spark, odd):
    wide = P.field_values_wide(spark, odd)
    long = P.entity_field_values(spark, odd)
    assert wide.count() == long.count()
    names = {r[0] for r in spark.read.parquet(f"{odd}/field_definitions.parquet")
             .select("field_name").distinct().collect() if r[0] is not None}
    assert set(wide.columns) == {"entity_type", "entity_id"} | names


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_field_history_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.field_history(spark, d), duck(d), P.FIELD_HISTORY_SQL)


def test_definition_commands_apply_in_order(spark, sf001):
    # made-up commands for the test, delivered out of order
    rows = [(4, "f", "UPDATE", {"label": "C", "field_type": "DATE"}, 3), (1, "f", "CREATE", {
                "label": "A", "field_type": "DROPDOWN", "entity_type": "TRADE", "dropdown_options": "x, y"}, 1),
            (3, "f", "UPDATE", {"description": "b", "max_length": "9"}, 2), (5, "f", "UPDATE", {"dropdown_options": " , "}, 4),
            (6, "f", "UPDATE", {"min_value": "2", "max_value": "1"}, 5), (7, "f", "UPDATE", {"max_length": "long"}, 6),
            (8, "f", "CREATE", {"label": "A"}, 7), (9, "f", "DELETE", None, 8), (10, "g", "UPDATE", {"label": "G"}, 1),
            (11, "h", "CREATE", {"label": "H", "field_type": "NONSENSE", "entity_type": "TRADE"}, 1),
            (12, "h", "erase", None, 2)]
    commands = spark.createDataFrame(rows, "record_id long, code string, action string, "
                                           "changes map<string,string>, day int").selectExpr(
        "*", "'FIELD_COMMAND' AS kind", "make_timestamp(2025, 1, day, 0, 0, 0) AS updated_at")
    defs = spark.read.parquet(f"{sf001}/field_definitions.parquet")
    out = C.apply_definition_commands(defs, commands)
    got = {r["command_id"]: r["reason"] or r["changes_text"] for r in out["results"].collect()}
    assert got == {1: None, 3: "description:  -> b; max_length: None -> 9", 4: "label: A -> C",
                   5: "options are missing", 6: "minimum above maximum", 7: "value of the wrong type",
                   8: "field name in use", 9: None, 10: "no such field", 11: "unknown field type",
                   12: "unknown action"}
    new = out["definitions"].join(defs, "udf_id", "left_anti").collect()
    assert [(r["field_name"], r["label"], r["description"], r["field_type"], r["dropdown_options"],
             r["max_length"], r["is_active"]) for r in new] == [("f", "C", "b", "DROPDOWN", ["x", "y"], 9, False)]
    assert out["definitions"].count() == defs.count() + 1


def test_field_maps_shuffle_stored_values_only_and_keep_names_shared_by_definitions(spark, sf001, capsys):
    defs = spark.read.parquet(f"{sf001}/field_definitions.parquet")
    values = spark.read.parquet(f"{sf001}/field_values.parquet")

    def rows(like, *given):
        return spark.createDataFrame([tuple(g.get(c) for c in like.columns) for g in given], like.schema)

    t = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    fields = rows(defs, *[dict(zip(("udf_id", "field_name", "default_value", "is_active", "entity_type"), r),
                               is_required=True) for r in [
        (1, "a", "d1", True, "TRADE"), (2, "a", "d2", True, "TRADE"), (3, "b", "d3", True, "TRADE"),
        (4, "c", "d4", False, "TRADE"), (5, "_corrupt_record", 'say "é"\n', True, "TRADE"), (6, "A", None, True, "POSITION")]])
    stored = rows(values, *[dict(zip(("udf_id", "entity_type", "entity_id", "updated_at", "value_text"), r)) for r in [
        (1, "TRADE", 1, t[1], "new"), (2, "TRADE", 1, t[0], "old"), (3, "TRADE", 1, t[0], "x"), (3, "TRADE", 1, t[1], None),
        (4, "TRADE", 1, t[0], "off"), (99, "TRADE", 2, t[0], "unknown"), (99, "COUNTERPARTY", 3, t[0], "unknown")]])
    maps = C.entity_field_values(stored, fields)
    odd = 'say "é"\n'
    assert {r.entity_id: r.fields for r in maps.collect()} == {
        1: {"a": "new", "b": None, "c": "off", "_corrupt_record": odd},
        2: {"a": "d2", "b": "d3", "_corrupt_record": odd}, 3: {}}
    wide = C.values_wide(maps, ["A", "_corrupt_record", "a", "b", "c"])
    assert sorted(tuple(r)[1:] for r in wide.collect()) == [
        (1, None, odd, "new", None, "off"), (2, None, odd, "d2", "d3", None), (3, None, None, None, None, None)]
    wide.explain()
    assert "fields[" not in capsys.readouterr().out  # no search of the map for each column
    missing = C.value_checks(stored, fields).where("rule = 'required_missing'")
    assert sorted((r.entity_id, r.udf_id) for r in missing.collect()) == [(1, 5), (2, 1), (2, 2), (2, 3), (2, 5)]
    # no step makes a row of each entity and default before a shuffle
    maps.explain()
    assert "LeftAnti" not in capsys.readouterr().out
