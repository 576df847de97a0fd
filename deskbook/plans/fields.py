"""Custom-field jobs: definition checks and lists, value text, checks,
entity maps, wide form, usage, merges, purges, history and export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.operators import fields as C
from deskbook.session import new_run_id, work_dir
from deskbook.sources.audit_table import append_events, append_export_event
from deskbook.sources.sinks import export_csv
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path

UTC = dt.timezone.utc
# Values updated before this moment form the store; later rows are the incoming batch.
DEFAULT_UPSERT_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=UTC)


def _vd(spark, d):
    return read_table(spark, d, "field_values"), read_table(spark, d, "field_definitions")


# DuckDB text of a stored value: first non-NULL typed column.
VALUE_TEXT_SQL = """coalesce(CAST(value_number AS VARCHAR), strftime(value_date, '%Y-%m-%d'),
  strftime(value_datetime, '%Y-%m-%d %H:%M:%S'),
  CASE WHEN value_boolean THEN 'True' WHEN NOT value_boolean THEN 'False' END,
  nullif(value_json, ''), value_text)"""


def field_definition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate custom-field definitions."""
    return C.definition_checks(read_table(spark, data_dir, "field_definitions"))


def _b(c):
    return f"({c} IS NULL OR trim({c}) = '')"


FIELD_DEFINITION_CHECKS_SQL = f"""
SELECT udf_id, 'field_name_required' AS rule FROM field_definitions WHERE {_b('field_name')}
UNION SELECT udf_id, 'label_required' FROM field_definitions WHERE {_b('label')}
UNION SELECT udf_id, 'field_type_required' FROM field_definitions WHERE {_b('field_type')}
UNION SELECT udf_id, 'entity_type_required' FROM field_definitions WHERE {_b('entity_type')}
UNION SELECT udf_id, 'field_type_invalid' FROM field_definitions
  WHERE NOT {_b('field_type')} AND field_type NOT IN ('TEXT', 'NUMBER', 'DATE', 'DATETIME',
        'BOOLEAN', 'DROPDOWN', 'MULTI_SELECT', 'CURRENCY', 'PERCENTAGE')
UNION SELECT udf_id, 'entity_type_invalid' FROM field_definitions
  WHERE NOT {_b('entity_type')} AND entity_type NOT IN ('PORTFOLIO', 'TRADE', 'POSITION',
        'COUNTERPARTY')
UNION SELECT udf_id, 'options_required' FROM field_definitions
  WHERE field_type IN ('DROPDOWN', 'MULTI_SELECT')
    AND (dropdown_options IS NULL OR len(dropdown_options) = 0)
UNION SELECT udf_id, 'min_above_max' FROM field_definitions WHERE min_value > max_value
UNION SELECT udf_id, 'duplicate_field_name' FROM field_definitions
  WHERE field_name IN (SELECT field_name FROM field_definitions GROUP BY field_name
                       HAVING count(*) > 1)
"""


def field_definition_list(spark: SparkSession, data_dir: str, entity_type=None, active=None,
                          search=None) -> DataFrame:
    """Definitions filtered by entity, activity and text, in display order."""
    return C.definition_list(read_table(spark, data_dir, "field_definitions"), entity_type,
                             active, search)


FIELD_DEFINITION_LIST_SQL = """
SELECT udf_id, field_name, label, field_type, entity_type, display_order, is_active
FROM field_definitions ORDER BY entity_type, display_order, field_name, udf_id
"""


def field_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value read back as one text."""
    return C.value_texts(read_table(spark, data_dir, "field_values"))


FIELD_VALUE_TEXT_SQL = f"""
SELECT udf_id, entity_type, entity_id, updated_at, {VALUE_TEXT_SQL} AS value FROM field_values
"""


def field_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's values checked against definitions."""
    return C.value_checks(*_vd(spark, data_dir))


FIELD_VALUE_CHECKS_SQL = """
WITH v AS (
  SELECT f.*, d.is_active AS d_active, d.field_type AS ft, d.max_length, d.min_value, d.max_value,
         d.dropdown_options AS opts,
         CASE WHEN json_valid(f.value_json) AND json_type(f.value_json) = 'ARRAY'
              THEN CAST(json_extract_string(f.value_json, '$[*]') AS VARCHAR[]) END AS elems
  FROM field_values f LEFT JOIN field_definitions d USING (udf_id)),
r AS (
  SELECT entity_type, entity_id, udf_id, 'unknown_field' AS rule FROM v
    WHERE NOT coalesce(d_active, false)
  UNION SELECT entity_type, entity_id, udf_id, 'too_long' FROM v
    WHERE d_active AND ft = 'TEXT' AND length(value_text) > max_length
  UNION SELECT entity_type, entity_id, udf_id, 'below_min' FROM v
    WHERE d_active AND ft IN ('NUMBER', 'CURRENCY', 'PERCENTAGE') AND value_number < min_value
  UNION SELECT entity_type, entity_id, udf_id, 'above_max' FROM v
    WHERE d_active AND ft IN ('NUMBER', 'CURRENCY', 'PERCENTAGE') AND value_number > max_value
  UNION SELECT entity_type, entity_id, udf_id, 'not_an_option' FROM v
    WHERE d_active AND ft = 'DROPDOWN' AND NOT coalesce(list_contains(opts, value_text), false)
  UNION SELECT entity_type, entity_id, udf_id, 'not_an_option' FROM v
    WHERE d_active AND ft = 'MULTI_SELECT' AND elems IS NOT NULL
      AND len(list_filter(elems, lambda e: NOT coalesce(list_contains(opts, e), false))) > 0
  UNION SELECT entity_type, entity_id, udf_id, 'not_a_list' FROM v
    WHERE d_active AND ft = 'MULTI_SELECT' AND elems IS NULL
  UNION SELECT e.entity_type, e.entity_id, d.udf_id, 'required_missing'
    FROM (SELECT DISTINCT entity_type, entity_id FROM field_values) e
    JOIN field_definitions d ON d.entity_type = e.entity_type AND d.is_active AND d.is_required
    WHERE NOT EXISTS (SELECT 1 FROM field_values x WHERE x.entity_type = e.entity_type
                      AND x.entity_id = e.entity_id AND x.udf_id = d.udf_id))
SELECT * FROM r
"""


def field_value_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level custom-field checks."""
    return C.value_row_checks(*_vd(spark, data_dir))


FIELD_VALUE_ROW_CHECKS_SQL = """
WITH v AS (
  SELECT f.*, d.entity_type AS det, d.is_required, d.field_type AS ft, d.min_value, d.max_value,
         d.dropdown_options AS opts,
         coalesce(CAST(value_number AS VARCHAR), strftime(value_date, '%Y-%m-%d'),
                  strftime(value_datetime, '%Y-%m-%d %H:%M:%S'),
                  CASE WHEN value_boolean THEN 'True' WHEN NOT value_boolean THEN 'False' END,
                  value_json, value_text) AS val
  FROM field_values f JOIN field_definitions d USING (udf_id))
SELECT DISTINCT udf_id, entity_type, entity_id, 'entity_mismatch' AS rule FROM v
  WHERE entity_type IS DISTINCT FROM det
UNION SELECT udf_id, entity_type, entity_id, 'required_empty' FROM v
  WHERE is_required AND (val IS NULL OR val = '')
UNION SELECT udf_id, entity_type, entity_id, 'not_an_option' FROM v
  WHERE ft = 'DROPDOWN' AND NOT coalesce(list_contains(opts, value_text), false)
UNION SELECT udf_id, entity_type, entity_id, 'below_min' FROM v
  WHERE value_number <> 0 AND min_value <> 0 AND value_number < min_value
UNION SELECT udf_id, entity_type, entity_id, 'above_max' FROM v
  WHERE value_number <> 0 AND max_value <> 0 AND value_number > max_value
"""


def entity_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's custom fields as a name-to-value map, with defaults."""
    return C.entity_field_values(*_vd(spark, data_dir))


ENTITY_FIELD_VALUES_SQL = f"""
WITH t AS (SELECT udf_id, entity_type, entity_id, updated_at, {VALUE_TEXT_SQL} AS value
           FROM field_values),
s AS (SELECT entity_type, entity_id, udf_id,
             arg_max({{'v': value}}, (updated_at, value IS NOT NULL, value)).v AS value,
             max(updated_at) AS updated_at
      FROM t GROUP BY ALL),
st AS (SELECT s.*, d.field_name, 1 AS src FROM s JOIN field_definitions d USING (udf_id)),
e AS (SELECT DISTINCT entity_type, entity_id FROM field_values),
df AS (SELECT e.entity_type, e.entity_id, d.udf_id, d.default_value AS value,
              CAST(NULL AS TIMESTAMPTZ) AS updated_at, d.field_name, 0 AS src
       FROM e JOIN field_definitions d ON d.entity_type = e.entity_type AND d.is_active
       WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.entity_type = e.entity_type
                         AND st.entity_id = e.entity_id AND st.udf_id = d.udf_id)),
b AS (SELECT entity_type, entity_id, udf_id, value, updated_at, field_name, src FROM st
      UNION ALL SELECT entity_type, entity_id, udf_id, value, updated_at, field_name, src FROM df),
n AS (SELECT entity_type, entity_id, field_name,
             arg_max({{'v': value}}, (src, updated_at IS NOT NULL, updated_at, udf_id)).v AS value
      FROM b GROUP BY ALL),
m AS (SELECT entity_type, entity_id, map_from_entries(list({{'k': field_name, 'v': value}})) AS f
      FROM n GROUP BY ALL)
SELECT e.entity_type, e.entity_id, coalesce(m.f, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS fields
FROM e LEFT JOIN m USING (entity_type, entity_id)
"""


def field_values_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom-field values as one column per field name, for reports and exports.

    The column list is the definitions' distinct field names (a small
    configuration list read once, sorted)."""
    values, defs = _vd(spark, data_dir)
    names = sorted(r[0] for r in defs.select("field_name").where(F.col("field_name").isNotNull())
                   .distinct().collect())
    # the definitions are counted once for every broadcast check below
    return C.values_wide(C.entity_field_values(values, defs, def_rows=defs.count()), names)


def field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values per definition, unused definitions with zero."""
    return C.field_usage(*_vd(spark, data_dir))


FIELD_USAGE_SQL = """
SELECT d.udf_id, d.field_name, count(v.udf_id) AS value_rows,
       count(DISTINCT (v.entity_type, v.entity_id)) FILTER (WHERE v.udf_id IS NOT NULL) AS entities
FROM field_definitions d LEFT JOIN field_values v USING (udf_id)
GROUP BY d.udf_id, d.field_name
"""


def field_unique_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of unique fields held by more than one entity."""
    return C.unique_breaches(*_vd(spark, data_dir))


FIELD_UNIQUE_BREACHES_SQL = f"""
WITH v AS (SELECT udf_id, entity_type, entity_id, {VALUE_TEXT_SQL} AS value FROM field_values
           WHERE udf_id IN (SELECT udf_id FROM field_definitions WHERE is_unique))
SELECT udf_id, value, count(DISTINCT (entity_type, entity_id)) AS entities
FROM v WHERE value IS NOT NULL GROUP BY udf_id, value HAVING count(DISTINCT (entity_type, entity_id)) > 1
"""


def field_history(spark: SparkSession, data_dir: str, entity_type: str | None = None,
                  entity_id: int | None = None) -> DataFrame:
    """Change history of values by entity (or all), newest first."""
    return C.value_history(read_table(spark, data_dir, "change_history"),
                           read_table(spark, data_dir, "field_definitions"),
                           read_table(spark, data_dir, "desk_users"), entity_type, entity_id)


DEFAULT_FIELD = 1


def cf_value(spark: SparkSession, data_dir: str, udf_id: int = DEFAULT_FIELD) -> DataFrame:
    """One custom field for every entity of its kind."""
    return C.cf_value(*_vd(spark, data_dir), udf_id)


def field_value_upsert(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = DEFAULT_UPSERT_CUTOFF,
                       write: bool = True) -> DataFrame:
    """Merge the incoming batch (values updated at or after ``cutoff``) into
    the store (values before it): one CREATE, UPDATE or ERROR per key. The
    merged store, history, errors and audit events are committed together."""
    values, defs = _vd(spark, data_dir)
    t = F.lit(cutoff).cast("timestamp")
    store = values.where(F.col("updated_at") < t)
    incoming = values.where(~(F.col("updated_at") < t) | F.col("updated_at").isNull())
    out = C.upsert_values(store, incoming, defs)
    if write:
        audit = out["history"].select(
            F.concat_ws("-", F.lit("cf"), "udf_id", "entity_type", "entity_id",
                        F.unix_micros("changed_at").cast("string")).alias("id"),
            F.col("changed_at").alias("ts"), F.col("changed_by").alias("user_id"), "action",
            F.lit("custom_field_value").alias("object_type"),
            F.concat_ws(":", "udf_id", "entity_type", "entity_id").alias("object_id"))
        key = "upsert-" + input_fingerprint(spark, table_path(data_dir, "field_values"),
                                            table_path(data_dir, "field_definitions"),
                                            extra=cutoff.isoformat())
        merged = CommittedStore.named(spark, "field_values", data_namespace(data_dir))
        merged.commit_many({"field_values": out["merged"], "history": out["history"],
                            "errors": out["errors"], "audit": audit}, key)
        append_events(spark, data_dir, merged.read_part(key, "audit"), key)
    return out["actions"]


FIELD_VALUE_UPSERT_SQL = """
WITH inc AS (SELECT f.*, (d.udf_id IS NOT NULL AND d.entity_type = f.entity_type) AS ok
             FROM field_values f LEFT JOIN field_definitions d ON d.udf_id = f.udf_id AND d.is_active
             WHERE NOT (f.updated_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')),
st AS (SELECT DISTINCT udf_id, entity_type, entity_id FROM field_values
       WHERE updated_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'),
k AS (SELECT udf_id, entity_type, entity_id,
             max(updated_at) FILTER (WHERE ok) AS w_any,
             arg_max(updated_at, (updated_at, created_at)) FILTER (WHERE ok) AS w
      FROM inc GROUP BY ALL)
SELECT k.udf_id, k.entity_type, k.entity_id,
       CASE WHEN k.w_any IS NULL THEN 'ERROR'
            WHEN st.udf_id IS NULL THEN 'CREATE' ELSE 'UPDATE' END AS action,
       k.w AS winner_updated_at
FROM k LEFT JOIN st USING (udf_id, entity_type, entity_id)
"""


def field_value_purge(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Delete values of unknown or inactive fields, keeping DELETE history."""
    values, defs = _vd(spark, data_dir)
    out = C.purge_values(values, defs)
    if write:
        audit = out["deleted"].select(
            # values may repeat, and each deleted one has its own event
            F.concat(F.lit("cf-del-"), F.expr("uuid()")).alias("id"),
            F.current_timestamp().alias("ts"), "action", F.lit("custom_field_value").alias("object_type"),
            F.concat_ws(":", "udf_id", "entity_type", "entity_id").alias("object_id"),
            F.create_map(F.lit("value"), "old_value").alias("old_value"))
        key = "purge-" + input_fingerprint(spark, table_path(data_dir, "field_values"),
                                           table_path(data_dir, "field_definitions"))
        purged = CommittedStore.named(spark, "field_values_purge", data_namespace(data_dir))
        purged.commit_many({"field_values": out["remaining"], "history": out["deleted"],
                            "audit": audit}, key)
        append_events(spark, data_dir, purged.read_part(key, "audit"), key)
    return out["deleted"]


FIELD_VALUE_PURGE_SQL = f"""
SELECT udf_id, entity_type, entity_id, 'DELETE' AS action, {VALUE_TEXT_SQL} AS old_value
FROM field_values
WHERE udf_id NOT IN (SELECT udf_id FROM field_definitions WHERE is_active)
"""

DEFINITION_CSV_HEADERS = ["Field Name", "Label", "Field Type", "Entity Type", "Required",
                          "Unique", "Active", "Display Order", "Group Name", "Created By",
                          "Created At"]


def export_field_definitions_csv(spark: SparkSession, data_dir: str,
                                 write: bool = True) -> DataFrame:
    """Definitions as one CSV file with display labels, plus an EXPORT event."""
    rows = C.export_definition_rows(read_table(spark, data_dir, "field_definitions"))
    if write:
        # sorted once and kept: the file, the count and the result read it
        rows = rows.checkpoint(eager=True)
        run = new_run_id()
        export_csv(spark, rows, work_dir(spark, "exports", "field_definitions", run),
                   DEFINITION_CSV_HEADERS, "field_definitions.csv")
        append_export_event(spark, data_dir, "custom_field", rows.count(), run)
    return rows


EXPORT_FIELD_DEFINITIONS_CSV_SQL = """
SELECT field_name, label,
       CASE field_type WHEN 'TEXT' THEN 'Text' WHEN 'NUMBER' THEN 'Number' WHEN 'DATE' THEN 'Date'
         WHEN 'DATETIME' THEN 'Date Time' WHEN 'BOOLEAN' THEN 'Boolean' WHEN 'DROPDOWN' THEN 'Dropdown'
         WHEN 'MULTI_SELECT' THEN 'Multi Select' WHEN 'CURRENCY' THEN 'Currency'
         WHEN 'PERCENTAGE' THEN 'Percentage' ELSE field_type END AS field_type,
       CASE entity_type WHEN 'PORTFOLIO' THEN 'Portfolio' WHEN 'TRADE' THEN 'Trade'
         WHEN 'POSITION' THEN 'Position' WHEN 'COUNTERPARTY' THEN 'Counterparty'
         ELSE entity_type END AS entity_type,
       CASE WHEN is_required THEN 'Yes' ELSE 'No' END AS required_flag,
       CASE WHEN is_unique THEN 'Yes' ELSE 'No' END AS unique_flag,
       CASE WHEN is_active THEN 'Yes' ELSE 'No' END AS active_flag,
       CAST(display_order AS VARCHAR) AS display_order, coalesce(group_name, '') AS group_name,
       '' AS created_by, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM field_definitions
ORDER BY field_definitions.entity_type, field_definitions.display_order,
         field_definitions.field_name
"""


def field_definition_commands(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Apply the delivered definition commands: one result per command; the new definitions are
    written as a snapshot."""
    out = C.apply_definition_commands(read_table(spark, data_dir, "field_definitions"),
                                      read_table(spark, data_dir, "static_data"))
    if write:
        key = input_fingerprint(spark, table_path(data_dir, "field_definitions"),
                                table_path(data_dir, "static_data"))
        CommittedStore.named(spark, "field_definitions", data_namespace(data_dir)).commit(
            out["definitions"], key)
    return out["results"]


FIELD_HISTORY_SQL = """
SELECT h.history_id, h.udf_id, d.field_name, h.entity_type, h.entity_id, h.action, h.old_value,
       h.new_value, h.changed_by, u.username AS actor_name, h.changed_at
FROM change_history h LEFT JOIN field_definitions d USING (udf_id)
LEFT JOIN desk_users u ON u.user_id = h.changed_by
WHERE h.kind = 'FIELD_VALUE'
"""

CF_VALUE_SQL = f"""
WITH d AS (SELECT * FROM field_definitions WHERE udf_id = {DEFAULT_FIELD}),
v AS (SELECT entity_id, udf_id, updated_at, {VALUE_TEXT_SQL} AS text
      FROM field_values WHERE entity_type = (SELECT entity_type FROM d)),
s AS (SELECT * FROM v WHERE udf_id = {DEFAULT_FIELD}
      QUALIFY row_number() OVER (PARTITION BY entity_id
                                 ORDER BY updated_at DESC, text DESC NULLS LAST) = 1)
SELECT e.entity_id,
       CASE WHEN s.udf_id IS NULL THEN (SELECT default_value FROM d) ELSE s.text END AS value,
       s.udf_id IS NULL AS is_default
FROM (SELECT DISTINCT entity_id FROM v) e LEFT JOIN s USING (entity_id)
"""
