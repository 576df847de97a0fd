"""User-defined custom fields: definitions, typed values, checks, merges.

Definitions are configuration (one row per field); values are activity rows
keyed by (udf_id, entity_type, entity_id). Joins from values or entities to
definitions broadcast the definitions after checking their row count: a
shuffle join on ``entity_type`` (four values) would send a quarter of all
entities to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from deskbook.functions.columns import blank, contains_ci, first_typed_value, given, value_text

# Field types and entity types a definition may name.
FIELD_TYPES = ["TEXT", "NUMBER", "DATE", "DATETIME", "BOOLEAN", "DROPDOWN", "MULTI_SELECT",
               "CURRENCY", "PERCENTAGE"]
ENTITY_TYPES = ["PORTFOLIO", "TRADE", "POSITION", "COUNTERPARTY"]
NUMERIC_TYPES = ["NUMBER", "CURRENCY", "PERCENTAGE"]
LIST_TYPES = ["DROPDOWN", "MULTI_SELECT"]

# Display labels of field and entity types, in definition order.
FIELD_TYPE_LABELS = {"TEXT": "Text", "NUMBER": "Number", "DATE": "Date", "DATETIME": "Date Time",
                     "BOOLEAN": "Boolean", "DROPDOWN": "Dropdown", "MULTI_SELECT": "Multi Select",
                     "CURRENCY": "Currency", "PERCENTAGE": "Percentage"}
ENTITY_TYPE_LABELS = {"PORTFOLIO": "Portfolio", "TRADE": "Trade", "POSITION": "Position",
                      "COUNTERPARTY": "Counterparty"}

# Definitions up to this many rows are broadcast to the value side.
BROADCAST_DEFINITIONS_MAX = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_DEFINITIONS_MAX,
               rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``
    (checked, one cheap count of a configuration table), else unchanged so
    the planner shuffles both sides."""
    n = rows if rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def enum_label(c: Column, labels: dict[str, str]) -> Column:
    """Code to display label; unknown codes pass through."""
    m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(m[c], c)


def definition_checks(defs: DataFrame) -> DataFrame:
    """One row per (udf_id, broken rule)."""
    ft, et = F.col("field_type"), F.col("entity_type")
    opts = F.col("dropdown_options")
    dup_names = (defs.groupBy("field_name").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select("field_name", F.lit(True).alias("_dup")))
    d = defs.join(dup_names, "field_name", "left")
    rules = [
        ("field_name_required", blank("field_name")),
        ("label_required", blank("label")),
        ("field_type_required", blank("field_type")),
        ("entity_type_required", blank("entity_type")),
        ("field_type_invalid", ~blank("field_type") & ~ft.isin(*FIELD_TYPES)),
        ("entity_type_invalid", ~blank("entity_type") & ~et.isin(*ENTITY_TYPES)),
        ("options_required", F.coalesce(ft.isin(*LIST_TYPES), F.lit(False))
         & (opts.isNull() | (F.size(opts) == 0))),
        ("min_above_max", F.coalesce(F.col("min_value") > F.col("max_value"), F.lit(False))),
        ("duplicate_field_name", F.col("_dup").isNotNull()),
    ]
    arr = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    return d.select("udf_id", F.explode(arr).alias("rule")).distinct()


def definition_list(defs: DataFrame, entity_type=None, active=None, search=None) -> DataFrame:
    df = defs
    if given(entity_type):
        df = df.where(F.col("entity_type") == entity_type)
    if active is not None:
        df = df.where(F.col("is_active") == F.lit(bool(active)))
    if given(search):
        df = df.where(contains_ci(["field_name", "label", "description"], search))
    return (df.select("udf_id", "field_name", "label", "field_type", "entity_type",
                      "display_order", "is_active")
            .orderBy("entity_type", "display_order", "field_name", "udf_id"))


def value_texts(values: DataFrame) -> DataFrame:
    return values.select("udf_id", "entity_type", "entity_id", "updated_at",
                         value_text().alias("value"))


def _def_cols(defs: DataFrame, *cols: str) -> DataFrame:
    return defs.select("udf_id", *[F.col(c).alias(f"d_{c}") for c in cols])


def value_checks(values: DataFrame, defs: DataFrame, def_rows: int | None = None) -> DataFrame:
    """Findings per entity: required fields missing, unknown or inactive
    fields, and per-type value rules, one row per (entity, udf_id, rule)."""
    d = small_side(_def_cols(defs, "is_active", "field_type", "max_length", "min_value",
                             "max_value", "dropdown_options"), rows=def_rows)
    v = values.join(d, "udf_id", "left")
    ft = F.col("d_field_type")
    opts = F.col("d_dropdown_options")
    elems = F.from_json(F.col("value_json"), "array<string>")
    is_list = F.json_array_length(F.col("value_json")).isNotNull()
    not_option = ~F.coalesce(F.array_contains(opts, F.col("value_text")), F.lit(False))
    bad_elem = F.coalesce(F.exists(elems, lambda e: ~F.coalesce(F.array_contains(opts, e),
                                                                F.lit(False))), F.lit(False))
    known = F.coalesce(F.col("d_is_active"), F.lit(False))
    rules = [
        ("unknown_field", ~known),
        ("too_long", known & (ft == "TEXT")
         & F.coalesce(F.length("value_text") > F.col("d_max_length"), F.lit(False))),
        ("below_min", known & ft.isin(*NUMERIC_TYPES)
         & F.coalesce(F.col("value_number") < F.col("d_min_value"), F.lit(False))),
        ("above_max", known & ft.isin(*NUMERIC_TYPES)
         & F.coalesce(F.col("value_number") > F.col("d_max_value"), F.lit(False))),
        ("not_an_option", known & (((ft == "DROPDOWN") & not_option)
                                   | ((ft == "MULTI_SELECT") & is_list & bad_elem))),
        ("not_a_list", known & (ft == "MULTI_SELECT") & ~is_list),
    ]
    arr = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    per_value = v.select("entity_type", "entity_id", "udf_id", F.explode(arr).alias("rule"))

    # each entity meets its type's required fields as one list, so only findings become rows
    required = small_side(defs.where(F.col("is_active") & F.col("is_required"))
                          .groupBy("entity_type").agg(F.collect_set("udf_id").alias("required")), rows=def_rows)
    held = values.groupBy("entity_type", "entity_id").agg(F.collect_set("udf_id").alias("held"))
    missing = (held.join(required, "entity_type")
               .select("entity_type", "entity_id", F.explode(F.array_except("required", "held")).alias("udf_id"),
                       F.lit("required_missing").alias("rule")))
    return per_value.distinct().unionByName(missing)


def value_row_checks(values: DataFrame, defs: DataFrame, def_rows: int | None = None) -> DataFrame:
    """Row-level checks; bounds are skipped when the value or bound is 0."""
    d = small_side(_def_cols(defs, "entity_type", "is_required", "field_type", "min_value",
                             "max_value", "dropdown_options"), rows=def_rows)
    v = values.join(d, "udf_id")
    val = first_typed_value()
    num, lo, hi = F.col("value_number"), F.col("d_min_value"), F.col("d_max_value")

    def nz(c):
        return c.isNotNull() & (c != 0)

    rules = [
        ("entity_mismatch", ~F.col("entity_type").eqNullSafe(F.col("d_entity_type"))),
        ("required_empty", F.coalesce(F.col("d_is_required"), F.lit(False))
         & (val.isNull() | (val == ""))),
        ("not_an_option", (F.col("d_field_type") == "DROPDOWN")
         & ~F.coalesce(F.array_contains(F.col("d_dropdown_options"), F.col("value_text")),
                       F.lit(False))),
        ("below_min", nz(num) & nz(lo) & (num < lo)),
        ("above_max", nz(num) & nz(hi) & (num > hi)),
    ]
    arr = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]),
                   lambda x: x.isNotNull())
    return v.select("udf_id", "entity_type", "entity_id", F.explode(arr).alias("rule")).distinct()


def latest_values(values: DataFrame, defs: DataFrame, def_rows: int | None = None) -> DataFrame:
    """Per entity and field name: the latest stored value's text (ties by the greater udf_id, then
    text). Values of unknown fields share the name NULL, so that no entity is lost."""
    d = small_side(defs.select("udf_id", "field_name"), rows=def_rows)
    txt = values.select("udf_id", "entity_type", "entity_id", "updated_at",
                        value_text().alias("value"))
    return (txt.join(d, "udf_id", "left").groupBy("entity_type", "entity_id", "field_name")
            .agg(F.max_by("value", F.struct("updated_at", "udf_id", "value")).alias("value")))


def entity_field_values(values: DataFrame, defs: DataFrame,
                        def_rows: int | None = None) -> DataFrame:
    """Each entity's fields as a name -> value map: stored values (active
    definition or not) plus defaults of active definitions not stored.

    Only stored values are shuffled. The defaults of an entity type are one map, which each
    entity's own values are laid over."""
    # a stored NULL is a value too: the struct tells it from a field that is not stored
    entry = F.when(F.col("field_name").isNotNull(), F.struct("field_name", F.struct("value")))
    stored = (latest_values(values, defs, def_rows).groupBy("entity_type", "entity_id")
              .agg(F.map_from_entries(F.collect_list(entry)).alias("stored")))
    # a name used by two definitions has the default of the later one
    defaults = (defs.where(F.col("is_active")).groupBy("entity_type", "field_name")
                .agg(F.max_by("default_value", "udf_id").alias("value")).groupBy("entity_type")
                .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("field_name", "value")))).alias("defaults")))
    defaults_or_none = F.coalesce("defaults", F.create_map().cast("map<string,string>"))
    fields = F.map_zip_with(defaults_or_none, "stored",
                            lambda name, default, own: F.when(own.isNull(), default).otherwise(own["value"]))
    # entries are in the order of their names; only names without a default need sorting in
    ordered = F.transform(F.array(fields), lambda m: F.when(
        F.size(m) > F.size(defaults_or_none), F.map_from_entries(F.array_sort(F.map_entries(m)))).otherwise(m))
    return (stored.join(small_side(defaults, rows=def_rows), "entity_type", "left")
            .select("entity_type", "entity_id", F.element_at(ordered, 1).alias("fields")))


def values_wide(long: DataFrame, field_names: list[str]) -> DataFrame:
    """Entity field maps as one column per field (names given, so the pivot
    needs no extra pass to discover them).

    Each map is read once, as JSON with a column per name; looking up every name would
    search the whole map for each column."""
    if not field_names:
        return long.select("entity_type", "entity_id")
    schema = StructType([StructField(n, StringType()) for n in field_names])
    # no field may pass for the column of unreadable records
    options = {"columnNameOfCorruptRecord": max(field_names) + "_"}
    return long.select("entity_type", "entity_id",
                       F.inline(F.array(F.from_json(F.to_json("fields"), schema, options))))


def field_usage(values: DataFrame, defs: DataFrame) -> DataFrame:
    per = values.groupBy("udf_id").agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.count_distinct("entity_type", "entity_id").alias("entities"))
    z = F.lit(0).cast("bigint")
    return (defs.select("udf_id", "field_name").join(per, "udf_id", "left")
            .select("udf_id", "field_name", F.coalesce("value_rows", z).alias("value_rows"),
                    F.coalesce("entities", z).alias("entities")))


def unique_breaches(values: DataFrame, defs: DataFrame) -> DataFrame:
    uniq = small_side(defs.where(F.col("is_unique")).select("udf_id"))
    v = (values.join(uniq, "udf_id", "left_semi")
         .select("udf_id", "entity_type", "entity_id", value_text().alias("value"))
         .where(F.col("value").isNotNull()))
    return (v.groupBy("udf_id", "value")
            .agg(F.count_distinct("entity_type", "entity_id").alias("entities"))
            .where(F.col("entities") > 1))


def value_history(history: DataFrame, defs: DataFrame, users: DataFrame,
                  entity_type: str | None = None, entity_id: int | None = None) -> DataFrame:
    """Recorded changes of values, newest first, with field and actor names; changes of unknown
    fields stay."""
    h = history.where(F.col("kind") == "FIELD_VALUE")
    if given(entity_type):
        h = h.where(F.col("entity_type") == entity_type)
    if entity_id is not None:
        h = h.where(F.col("entity_id") == entity_id)
    u = users.select(F.col("user_id").alias("changed_by"), F.col("username").alias("actor_name"))
    return (h.join(defs.select("udf_id", "field_name"), "udf_id", "left").join(u, "changed_by", "left")
            .select("history_id", "udf_id", "field_name", "entity_type", "entity_id", "action",
                    "old_value", "new_value", "changed_by", "actor_name", "changed_at")
            .orderBy(F.col("changed_at").desc(), F.col("history_id").desc()))


def export_definition_rows(defs: DataFrame) -> DataFrame:
    def yn(c: str) -> Column:
        return F.when(F.col(c), "Yes").otherwise("No")

    return (defs.orderBy("entity_type", "display_order", "field_name")
            .select("field_name", "label",
                    enum_label(F.col("field_type"), FIELD_TYPE_LABELS).alias("field_type"),
                    enum_label(F.col("entity_type"), ENTITY_TYPE_LABELS).alias("entity_type"),
                    yn("is_required").alias("required_flag"), yn("is_unique").alias("unique_flag"),
                    yn("is_active").alias("active_flag"),
                    F.col("display_order").cast("string").alias("display_order"),
                    F.coalesce("group_name", F.lit("")).alias("group_name"),
                    F.lit("").alias("created_by"),
                    F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at")))


VALUE_KEY = ["udf_id", "entity_type", "entity_id"]


def upsert_values(store: DataFrame, incoming: DataFrame, defs: DataFrame,
                  def_rows: int | None = None) -> dict[str, DataFrame]:
    """Merge incoming values into the store by key.

    An incoming row is valid when its field is an active definition of the
    same entity type; per key, the valid row with the latest updated_at
    (then created_at) wins. Returns ``actions`` (one row per incoming key:
    CREATE, UPDATE or ERROR), ``merged`` (the new store, one row per key),
    ``history`` (old and new text per accepted change) and ``errors``.
    """
    d = small_side(defs.where(F.col("is_active"))
                   .select("udf_id", F.col("entity_type").alias("_det")), rows=def_rows)
    inc = incoming.join(d, "udf_id", "left")
    valid = F.coalesce(F.col("entity_type") == F.col("_det"), F.lit(False))
    inc = inc.withColumn("_valid", valid)
    row = F.struct(*[F.col(c) for c in incoming.columns])
    per_key = inc.groupBy(*VALUE_KEY).agg(
        F.max_by(F.when(F.col("_valid"), row),
                 F.when(F.col("_valid"), F.struct("updated_at", "created_at"))).alias("w"),
        F.max(F.when(F.col("_det").isNull(), 1).otherwise(0)).alias("_unknown"))
    cur = (store.groupBy(*VALUE_KEY)
           .agg(F.max_by(F.struct(*[F.col(c) for c in store.columns]),
                         F.struct("updated_at", "created_at")).alias("c")))
    j = per_key.join(cur, VALUE_KEY, "left")
    action = (F.when(F.col("w").isNull(), "ERROR").when(F.col("c").isNull(), "CREATE")
              .otherwise("UPDATE"))
    # materialised once: actions, history, errors and the merged store read it
    acts = j.select(*VALUE_KEY, action.alias("action"),
                    F.col("w.updated_at").alias("winner_updated_at"), "w", "c", "_unknown") \
        .checkpoint(eager=True)
    actions = acts.select(*VALUE_KEY, "action", "winner_updated_at")

    def text_of(s: str) -> Column:
        return value_text(*[F.col(f"{s}.{c}") for c in
                            ("value_number", "value_date", "value_datetime", "value_boolean",
                             "value_json", "value_text")])

    history = (acts.where(F.col("action") != "ERROR")
               .select(*VALUE_KEY, "action",
                       F.when(F.col("action") == "UPDATE", text_of("c")).alias("old_value"),
                       text_of("w").alias("new_value"),
                       F.col("w.updated_by").alias("changed_by"),
                       F.col("w.updated_at").alias("changed_at")))
    errors = (acts.where(F.col("action") == "ERROR")
              .select(*VALUE_KEY, F.when(F.col("_unknown") == 1,
                                         "unknown or inactive field")
                      .otherwise("entity type does not match the field").alias("reason")))
    winners = acts.where(F.col("action") != "ERROR").select("w.*")
    untouched = (cur.join(winners.select(*VALUE_KEY), VALUE_KEY, "left_anti").select("c.*"))
    merged = untouched.unionByName(winners.select(*store.columns))
    return {"actions": actions, "merged": merged, "history": history, "errors": errors}


def purge_values(values: DataFrame, defs: DataFrame, def_rows: int | None = None
                 ) -> dict[str, DataFrame]:
    """Split values into ``deleted`` rows (unknown or inactive field, with a
    DELETE history entry and old text) and ``remaining`` rows."""
    active = small_side(defs.where(F.col("is_active")).select("udf_id"), rows=def_rows)
    deleted = values.join(active, "udf_id", "left_anti")
    remaining = values.join(active, "udf_id", "left_semi")
    history = deleted.select("udf_id", "entity_type", "entity_id", F.lit("DELETE").alias("action"),
                             value_text().alias("old_value"))
    return {"deleted": history, "remaining": remaining}


# Definition attributes an update may change; others that it names are ignored.
EDITABLE_ATTRIBUTES = ["label", "description", "is_required", "is_unique", "default_value",
                       "dropdown_options", "min_value", "max_value", "max_length", "display_order",
                       "group_name", "is_active"]
# Attributes fixed when the field is created.
FIXED_ATTRIBUTES = ["field_type", "entity_type"]
ATTRIBUTES = EDITABLE_ATTRIBUTES + FIXED_ATTRIBUTES
# What a new field has where its command is silent.
NEW_FIELD = {"description": "", "is_required": "false", "is_unique": "false", "display_order": "0",
             "group_name": "", "is_active": "true"}
DEFINITION_RESULT = ("array<struct<command_id:bigint,action:string,accepted:boolean,reason:string,"
                     "changes_text:string>>")
_TEXT_MAP = "map<string,string>"


def _attribute_texts(defs: DataFrame) -> Column:
    """A definition's attributes as a map of texts; options as a JSON list."""
    parts = [x for f in ATTRIBUTES for x in (F.lit(f), F.to_json(f) if f == "dropdown_options"
                                             else F.col(f).cast("string"))]
    return F.create_map(*parts)


def _normal_text(defs: DataFrame, name: Column, text: Column) -> Column:
    """A requested value in the form that ``_attribute_texts`` gives; NULL if it can't be read."""
    out = F.when(name == "dropdown_options", F.to_json(parse_options(text)))
    for f in ATTRIBUTES:
        kind = defs.schema[f].dataType.simpleString()
        if kind != "string" and f != "dropdown_options":
            out = out.when(name == f, F.trim(text).try_cast(kind).cast("string"))
    return out.otherwise(text)


def _definition_step(acc: Column, x: Column) -> Column:
    """The state after one command, with its verdict added."""
    old, action, asked = acc["attributes"], x["action"], x["changes"]
    create, update, delete = action == "CREATE", action == "UPDATE", action == "DELETE"
    given_now = F.map_filter(asked, lambda k, v: create | k.isin(*EDITABLE_ATTRIBUTES))
    base = F.when(create, F.create_map(*[F.lit(t) for kv in NEW_FIELD.items() for t in kv])) \
        .when(delete, F.map_filter(old, lambda k, v: k != "is_active")).otherwise(old)
    change = F.when(delete, F.create_map(F.lit("is_active"), F.lit("false"))).otherwise(given_now)
    wanted = F.map_zip_with(base, change,
                            lambda k, a, b: F.when(F.map_contains_key(change, k), b).otherwise(a))

    def decide(new: Column) -> Column:
        def number(f: str) -> Column:
            return new[f].try_cast("decimal(20,6)")

        def unknown(f: str, allowed: list[str]) -> Column:
            return ~F.coalesce(new[f].isin(*allowed), F.lit(False))

        empty = F.coalesce(new["dropdown_options"], F.lit("[]")) == "[]"
        reason = (F.when(~F.coalesce(create | update | delete, F.lit(False)), "unknown action")
                  .when(create & acc["exists"], "field name in use")
                  .when(~create & ~acc["exists"], "no such field")
                  .when(delete, F.lit(None).cast("string"))
                  .when(x["unreadable"], "value of the wrong type")
                  .when(blank(new["label"]), "label is missing")
                  .when(unknown("field_type", FIELD_TYPES), "unknown field type")
                  .when(unknown("entity_type", ENTITY_TYPES), "unknown entity type")
                  .when(new["field_type"].isin(*LIST_TYPES) & empty, "options are missing")
                  .when(number("min_value") > number("max_value"), "minimum above maximum"))
        none = F.lit("None")
        text = F.array_join(F.filter(F.array(*[
            F.when(~new[f].eqNullSafe(old[f]),
                   F.concat(F.lit(f"{f}: "), F.coalesce(old[f], none), F.lit(" -> "),
                            F.coalesce(new[f], none))) for f in EDITABLE_ATTRIBUTES]),
            lambda c: c.isNotNull()), "; ")
        return F.struct(new.alias("new"), reason.alias("reason"), text.alias("text"))

    def apply(d: Column) -> Column:
        ok = d["reason"].isNull()
        verdict = F.struct(x["command_id"].alias("command_id"), action.alias("action"), ok.alias("accepted"),
                           d["reason"].alias("reason"), F.when(ok & update, d["text"]).alias("changes_text"))
        return F.struct(
            (acc["exists"] | ok).alias("exists"),
            F.when(ok, d["new"]).otherwise(old).alias("attributes"),
            F.when(ok & create, x["ts"]).otherwise(acc["created_at"]).alias("created_at"),
            F.when(ok, x["ts"]).otherwise(acc["updated_at"]).alias("updated_at"),
            F.concat(acc["results"], F.array(verdict).cast(DEFINITION_RESULT)).alias("results"))

    # one-element transforms bind a value once for the expressions that use it
    return F.element_at(F.transform(F.transform(F.array(wanted), decide), apply), 1)


def apply_definition_commands(defs: DataFrame, static: DataFrame) -> dict[str, DataFrame]:
    """Create, update and soft-delete field definitions by the delivered commands.

    The commands of a field name apply by time, ties by record_id, each to the definition that the
    accepted ones before it left. A command is refused when the definition would break a rule.
    Definitions are configuration, so the commands of one name fit into one row. Returns
    ``results``, one row per command, and the new ``definitions``.
    """
    changes = F.coalesce("changes", F.create_map().cast(_TEXT_MAP))
    normal = F.transform_values(changes, lambda k, v: _normal_text(defs, k, v))
    unreadable = F.size(F.map_filter(F.map_zip_with(changes, normal, lambda k, a, b: ~blank(a) & b.isNull()),
                                     lambda k, lost: lost)) > 0
    command = F.struct(F.col("updated_at").alias("ts"), F.col("record_id").alias("command_id"), "action",
                       normal.alias("changes"), unreadable.alias("unreadable"))

    def by_time(a: Column, b: Column) -> Column:
        x, y = F.struct(a["ts"], a["command_id"]), F.struct(b["ts"], b["command_id"])
        return F.when(x < y, -1).when(x > y, 1).otherwise(0)

    batches = (static.where(F.col("kind") == "FIELD_COMMAND").groupBy(F.col("code").alias("field_name"))
               .agg(F.array_sort(F.collect_list(command), by_time).alias("commands")))
    state = F.struct(F.lit(True).alias("exists"), _attribute_texts(defs).alias("attributes"), "created_at",
                     "updated_at")
    current = defs.groupBy("field_name").agg(F.min_by(F.struct("udf_id", state.alias("s")), "udf_id").alias("d"))
    s = F.col("d.s")
    start = F.struct(F.coalesce(s["exists"], F.lit(False)).alias("exists"),
                     F.coalesce(s["attributes"], F.create_map().cast(_TEXT_MAP)).alias("attributes"),
                     s["created_at"].alias("created_at"), s["updated_at"].alias("updated_at"),
                     F.array().cast(DEFINITION_RESULT).alias("results"))
    folded = (batches.join(current, "field_name", "left")
              .select("field_name", F.coalesce("d.udf_id", F.abs(F.xxhash64("field_name"))).alias("udf_id"),
                      F.aggregate("commands", start, _definition_step).alias("s")).checkpoint())
    results = folded.select("field_name", F.inline("s.results")).select(
        "command_id", "field_name", "action", "accepted", "reason", "changes_text")

    def typed(f: str) -> Column:
        text, kind = F.col("s.attributes")[f], defs.schema[f].dataType
        return (F.from_json(text, "array<string>") if f == "dropdown_options" else text.try_cast(kind)).alias(f)

    touched = folded.where("s.exists").select(*[
        typed(f) if f in ATTRIBUTES else F.col(f"s.{f}") if f in ("created_at", "updated_at") else F.col(f)
        for f in defs.columns])
    return {"results": results,
            "definitions": defs.join(touched, "udf_id", "left_anti").unionByName(touched)}


TYPED_COLUMNS = ["value_text", "value_number", "value_date", "value_datetime", "value_boolean",
                 "value_json"]
# Texts that read as false for a BOOLEAN field; anything else non-blank is true.
FALSE_TEXTS = ["", "0", "false", "no", "off", "none"]


def set_typed_value(raw: DataFrame, defs: DataFrame, def_rows: int | None = None) -> DataFrame:
    """Route raw text values ``(udf_id, entity_type, entity_id, raw)`` to the
    one typed column of their field's type: numbers, dates and datetimes by
    safe casts (a bad value gives NULL instead of failing the job), booleans
    by truthiness, list fields as JSON when the text is a JSON array, other
    text as text with blank text stored as NULL."""
    d = small_side(defs.select("udf_id", F.col("field_type").alias("_ft")), rows=def_rows)
    r = raw.join(d, "udf_id", "left")
    ft, v = F.col("_ft"), F.col("raw")
    t = F.trim(v)
    is_json_list = F.json_array_length(v).isNotNull()
    return r.select(
        "udf_id", "entity_type", "entity_id",
        F.when(ft.isin("TEXT", "DROPDOWN") | ft.isNull()
               | ((ft == "MULTI_SELECT") & ~is_json_list), F.nullif(v, F.lit("")))
        .cast("string").alias("value_text"),
        F.when(ft.isin(*NUMERIC_TYPES), t.try_cast("decimal(20,6)")).alias("value_number"),
        F.when(ft == "DATE", F.try_to_date(t, "yyyy-MM-dd")).alias("value_date"),
        F.when(ft == "DATETIME", F.try_to_timestamp(t)).alias("value_datetime"),
        F.when(ft == "BOOLEAN", ~F.lower(F.coalesce(t, F.lit(""))).isin(*FALSE_TEXTS))
        .alias("value_boolean"),
        F.when((ft == "MULTI_SELECT") & is_json_list, v).alias("value_json"))


def cf_value(values: DataFrame, defs: DataFrame, udf_id: int) -> DataFrame:
    """One custom field for every entity of its kind: the latest stored value (even a NULL one),
    or the field's default where nothing is stored."""
    one = defs.where(F.col("udf_id") == udf_id)
    entity_type = one.select(F.max("entity_type")).scalar()
    default = one.select(F.max("default_value")).scalar()
    stored = F.when(F.col("udf_id") == udf_id, F.struct("updated_at", value_text().alias("text")))
    per = (values.where(F.col("entity_type") == entity_type).groupBy("entity_id")
           .agg(F.max(stored).alias("s")))
    absent = F.col("s").isNull()
    return per.select("entity_id", F.when(absent, default).otherwise(F.col("s.text")).alias("value"),
                      absent.alias("is_default"))


def parse_options(text: Column) -> Column:
    """Dropdown options from comma-separated text: split, trim, drop blanks."""
    return F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")


def enforce_single_default(fields: DataFrame, group: str = "subtype") -> DataFrame:
    """At most one default per group: the default saved last keeps the flag."""
    w = Window.partitionBy(group, "is_default").orderBy(F.col("updated_at").desc_nulls_last())
    ranked = fields.withColumn("_r", F.when(F.col("is_default"), F.row_number().over(w)))
    return ranked.withColumn("is_default", F.coalesce(F.col("_r") == 1, F.lit(False))).drop("_r")
