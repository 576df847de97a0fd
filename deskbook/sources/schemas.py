"""Declared schemas of the back-office tables.

Every table is read with its declared schema, never an inferred one, so a
file that drifts from its declared schema fails at read time instead of producing
silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()
_STR_MAP = T.MapType(T.StringType(), T.StringType(), True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DESK_USERS = _struct(
    ("user_id", _L), ("username", _S), ("first_name", _S), ("middle_name", _S),
    ("last_name", _S), ("employee_id", _S), ("email", _S), ("phone", _S),
    ("department", _S), ("employment_status", _S), ("is_active", _B),
    ("is_superuser", _B), ("account_locked_until", _TS),
    ("failed_login_attempts", _I), ("date_joined", _TS),
)

GROUP_MEMBERS = _struct(
    ("group_id", _L), ("user_id", _L), ("group_name", _S), ("is_active", _B),
    ("is_deleted", _B), ("valid_from", _TS), ("valid_until", _TS), ("is_primary", _B),
)

GROUP_RIGHTS = _struct(
    ("permission_id", _L), ("group_id", _L), ("group_name", _S), ("permission_name", _S),
    ("can_view", _B), ("can_create", _B), ("can_edit", _B), ("can_delete", _B),
    ("can_approve", _B), ("read_write", _S), ("is_active", _B), ("is_deleted", _B),
)

FIELD_DEFINITIONS = _struct(
    ("udf_id", _L), ("field_name", _S), ("label", _S), ("description", _S),
    ("field_type", _S), ("entity_type", _S), ("is_required", _B), ("is_unique", _B),
    ("default_value", _S), ("dropdown_options", T.ArrayType(T.StringType(), True)),
    ("min_value", T.DecimalType(20, 6)), ("max_value", T.DecimalType(20, 6)),
    ("max_length", _I), ("display_order", _I), ("group_name", _S), ("is_active", _B),
    ("created_at", _TS), ("updated_at", _TS),
)

PORTFOLIOS = _struct(
    ("portfolio_id", _L), ("code", _S), ("name", _S), ("description", _S),
    ("currency", _S), ("manager", _S), ("portfolio_client", _S), ("portfolio_group", _S),
    ("initial_capital", T.DecimalType(15, 2)), ("cash_balance", T.DecimalType(20, 2)),
    ("status", _S), ("is_active", _B), ("created_by", _L), ("submitted_by", _L),
    ("reviewed_by", _L), ("created_at", _TS), ("submitted_for_approval_at", _TS),
    ("reviewed_at", _TS), ("review_comments", _S), ("updated_at", _TS),
)

HOLDINGS = _struct(
    ("portfolio_id", _L), ("symbol", _S), ("quantity", _I),
    ("average_buy_price", T.DecimalType(12, 2)), ("last_price", T.DecimalType(12, 2)),
    ("created_at", _TS), ("updated_at", _TS),
)

TRADE_ORDERS = _struct(
    ("order_id", _S), ("portfolio_id", _L), ("client_id", _S), ("broker_code", _S),
    ("symbol", _S), ("side", _S), ("order_type", _S), ("quantity", _I),
    ("price", T.DecimalType(12, 2)), ("stop_price", T.DecimalType(12, 2)),
    ("validity", _S), ("status", _S), ("created_by", _L), ("approved_by", _L),
    ("rejection_reason", _S), ("notes", _S), ("created_at", _TS), ("updated_at", _TS),
    ("approved_at", _TS),
)

FILLS = _struct(
    ("trade_id", _S), ("order_id", _S), ("symbol", _S), ("side", _S), ("quantity", _I),
    ("price", T.DecimalType(12, 2)), ("commission", T.DecimalType(10, 2)),
    ("tax", T.DecimalType(10, 2)), ("other_charges", T.DecimalType(10, 2)),
    ("exchange_trade_id", _S), ("executed_at", _TS), ("executed_by_name", _S),
    ("metadata", _S),
)

AUDIT_TRAIL = _struct(
    ("id", _S), ("ts", _TS), ("user_id", _L), ("username", _S), ("action", _S),
    ("severity", _S), ("level", _S), ("category", _S), ("object_type", _S),
    ("object_id", _S), ("description", _S), ("old_value", _STR_MAP),
    ("new_value", _STR_MAP), ("ip_address", _S), ("user_agent", _S),
    ("success", _B), ("error_message", _S),
)

REQUEST_LOG = _struct(
    ("ts", _TS), ("username", _S), ("method", _S), ("path", _S), ("status_code", _I),
    ("forwarded_for", _S), ("remote_addr", _S), ("user_agent", _S), ("is_xhr", _B),
)

WORKFLOW_COMMANDS = _struct(
    ("command_id", _L), ("object_type", _S), ("object_id", _S), ("seq", _I),
    ("action", _S), ("actor", _L), ("comment", _S), ("fields", _STR_MAP), ("ts", _TS),
)

FIELD_VALUES = _struct(
    ("udf_id", _L), ("entity_type", _S), ("entity_id", _L), ("value_text", _S),
    ("value_number", T.DecimalType(20, 6)), ("value_date", _D), ("value_datetime", _TS),
    ("value_boolean", _B), ("value_json", _S), ("created_at", _TS), ("updated_at", _TS),
    ("updated_by", _L),
)

# Delivered reference data, classification and field commands; ``kind`` says what a row is.
STATIC_DATA = _struct(
    ("record_id", _L), ("kind", _S), ("parent_id", _L), ("code", _S), ("name", _S),
    ("is_active", _B), ("display_order", _I), ("updated_at", _TS), ("full_name", _S),
    ("symbol", _S), ("precision", _I), ("rate_precision", _I), ("calendar", _S),
    ("spot_schedule", _S), ("description", _S), ("holiday_date", _S), ("legal_name", _S),
    ("counterparty_type", _S), ("email", _S), ("phone", _S), ("city", _S), ("country", _S),
    ("status", _S), ("risk_category", _S), ("is_required", _B), ("is_default", _B),
    ("action", _S), ("changes", _STR_MAP), ("actor", _L),
)

TRANSACTIONS = _struct(
    ("transaction_id", _S), ("portfolio_id", _L), ("transaction_type", _S), ("symbol", _S),
    ("quantity", _I), ("price", T.DecimalType(12, 2)), ("amount", T.DecimalType(15, 2)),
    ("reference_id", _S), ("transaction_date", _TS),
)

POSITION_SNAPSHOTS = _struct(
    ("portfolio_id", _L), ("symbol", _S), ("snapshot_date", _D), ("quantity", _I),
    ("average_price", T.DecimalType(12, 2)), ("market_price", T.DecimalType(12, 2)),
    ("realized_pnl", T.DecimalType(15, 2)), ("unrealized_pnl", T.DecimalType(15, 2)),
)

CHANGE_HISTORY = _struct(
    ("history_id", _L), ("kind", _S), ("entity_type", _S), ("entity_id", _L), ("udf_id", _L),
    ("action", _S), ("status", _S), ("changes", _S), ("comments", _S), ("old_value", _S),
    ("new_value", _S), ("changed_by", _L), ("changed_at", _TS),
)

NATION = _struct(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I))
REGION = _struct(("r_regionkey", _I), ("r_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "desk_users": DESK_USERS,
    "group_members": GROUP_MEMBERS,
    "group_rights": GROUP_RIGHTS,
    "field_definitions": FIELD_DEFINITIONS,
    "portfolios": PORTFOLIOS,
    "holdings": HOLDINGS,
    "trade_orders": TRADE_ORDERS,
    "fills": FILLS,
    "audit_trail": AUDIT_TRAIL,
    "request_log": REQUEST_LOG,
    "workflow_commands": WORKFLOW_COMMANDS,
    "field_values": FIELD_VALUES,
    "static_data": STATIC_DATA,
    "transactions": TRANSACTIONS,
    "position_snapshots": POSITION_SNAPSHOTS,
    "change_history": CHANGE_HISTORY,
    "nation": NATION,
    "region": REGION,
}

# The back-office tables whose loads are reconciled, in load order (configuration first).
BACK_OFFICE_TABLES = [
    "desk_users", "group_members", "group_rights", "field_definitions",
    "portfolios", "holdings", "trade_orders", "fills", "audit_trail",
    "request_log", "workflow_commands", "field_values",
]
