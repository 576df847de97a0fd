"""Orders and fills: lists, pages, checks, flags, dashboards and roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskbook.functions.columns import blank, contains_ci, display_name, given
from deskbook.functions.ordering import with_global_position
from deskbook.operators.access import active_memberships, holders
from deskbook.operators.relational import paginate

# Order statuses, sides, order types and validities the order form accepts.
ORDER_STATUSES = ["DRAFT", "PENDING_APPROVAL", "APPROVED", "REJECTED", "SUBMITTED",
                  "PARTIALLY_FILLED", "FILLED", "CANCELLED", "EXPIRED"]
SIDES = ["BUY", "SELL"]
ORDER_TYPES = ["MARKET", "LIMIT", "STOP_LOSS", "STOP_LOSS_LIMIT"]
VALIDITIES = ["DAY", "IOC", "GTC"]

PAGE_SIZE = 25


def _usernames(users: DataFrame, key: str, name: str) -> DataFrame:
    return users.select(F.col("user_id").alias(key), F.col("username").alias(name))


def order_list(orders: DataFrame, users: DataFrame, status=None, side=None, order_type=None,
               symbol=None, client_id=None) -> DataFrame:
    """Orders matching the given filters, newest first, with maker and
    checker user names. A status outside the known ones is ignored."""
    df = orders
    if given(status) and status in ORDER_STATUSES:
        df = df.where(F.col("status") == status)
    for c, v in (("side", side), ("order_type", order_type), ("symbol", symbol),
                 ("client_id", client_id)):
        if given(v):
            df = df.where(F.col(c) == v)
    df = (df.join(_usernames(users, "created_by", "maker_name"), "created_by", "left")
          .join(_usernames(users, "approved_by", "checker_name"), "approved_by", "left"))
    return df.select("order_id", "symbol", "side", "order_type", "quantity", "price", "status",
                     "client_id", "created_at", "maker_name", "checker_name") \
        .orderBy(F.col("created_at").desc(), F.col("order_id").desc())


def order_page(orders: DataFrame, page="1", size: int = PAGE_SIZE) -> DataFrame:
    """One page of the newest-first order list; out-of-range pages clamp to
    the last page, non-integers mean page 1."""
    base = orders.select("order_id", "status", "created_at")
    out = paginate(base, [F.col("created_at").desc(), F.col("order_id").desc()], page, size)
    return out.select(F.col("position").cast("bigint"), "order_id", "status", "created_at",
                      "page", "pages")


def order_action_flags(orders: DataFrame, users: DataFrame, members: DataFrame,
                       rights: DataFrame, viewer: int) -> DataFrame:
    """Which actions each order offers one viewer."""
    may = viewer_holds(users, members, rights, "order", "approve", viewer)
    v = F.lit(viewer).cast("long")
    own = F.coalesce(F.col("created_by") == v, F.lit(False))
    draft_own = (F.col("status") == "DRAFT") & own
    pending_other = (F.col("status") == "PENDING_APPROVAL") & ~own
    return orders.select(
        "order_id", "status",
        F.coalesce(draft_own, F.lit(False)).alias("can_edit"),
        F.coalesce(draft_own, F.lit(False)).alias("can_submit"),
        F.coalesce(pending_other & may, F.lit(False)).alias("can_approve"),
        F.coalesce(pending_other & may, F.lit(False)).alias("can_reject"),
        F.coalesce(draft_own, F.lit(False)).alias("can_delete"))


def viewer_holds(users: DataFrame, members: DataFrame, rights: DataFrame, obj: str,
                 action: str, viewer: int) -> Column:
    """Boolean scalar subquery: does ``viewer`` hold (obj, action)?"""
    h = holders(users, members, rights, obj, action).where(F.col("user_id") == viewer)
    return h.select(F.count(F.lit(1)) > 0).scalar()


def _findings(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (key, rule) whose condition is true."""
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                   lambda x: x.isNotNull())
    return df.select(key, F.explode(arr).alias("rule"))


def order_checks(orders: DataFrame) -> DataFrame:
    """Order form rules, one row per broken rule."""
    q, ot, price, stop = F.col("quantity"), F.col("order_type"), F.col("price"), F.col("stop_price")

    def present_not_in(c, allowed):
        return ~blank(c) & ~F.col(c).isin(*allowed)

    rules = [
        ("symbol_required", blank("symbol")),
        ("side_required", blank("side")),
        ("order_type_required", blank("order_type")),
        ("validity_required", blank("validity")),
        ("quantity_required", q.isNull()),
        ("quantity_min", F.coalesce(q < 1, F.lit(False))),
        ("side_invalid", present_not_in("side", SIDES)),
        ("order_type_invalid", present_not_in("order_type", ORDER_TYPES)),
        ("validity_invalid", present_not_in("validity", VALIDITIES)),
        ("price_required", F.coalesce(ot.isin("LIMIT", "STOP_LOSS_LIMIT"), F.lit(False))
         & (price.isNull() | F.coalesce(price <= 0, F.lit(False)))),
        ("stop_price_required", F.coalesce(ot.isin("STOP_LOSS", "STOP_LOSS_LIMIT"), F.lit(False))
         & (stop.isNull() | F.coalesce(stop <= 0, F.lit(False)))),
    ]
    return _findings(orders, "order_id", rules)


def order_row_checks(orders: DataFrame) -> DataFrame:
    """Bulk pre-save checks: missing fields ('' and 0 count as missing) and
    positive quantity and price, one message per (order, field)."""
    def missing_text(c):
        return F.col(c).isNull() | (F.col(c) == "")

    q, p = F.col("quantity"), F.col("price")
    msgs = [
        ("order_type", F.when(missing_text("order_type"), "Order Type is required")),
        ("side", F.when(missing_text("side"), "Side is required")),
        ("symbol", F.when(missing_text("symbol"), "Symbol is required")),
        ("quantity", F.when(q.isNull(), "Quantity is required")
         .when(q <= 0, "Quantity must be greater than 0")),
        ("price", F.when(p.isNull(), "Price is required")
         .when(p <= 0, "Price must be greater than 0")),
        ("created_at", F.when(F.col("created_at").isNull(), "Created At is required")),
    ]
    arr = F.filter(F.array(*[F.struct(F.lit(f).alias("field"), m.alias("message"))
                             for f, m in msgs]), lambda x: x["message"].isNotNull())
    return orders.select("order_id", F.explode(arr).alias("e")).select(
        "order_id", "e.field", "e.message")


def actor_names(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Maker and checker display names ('Full Name (EMP)') of every order."""
    u = users.select("user_id", display_name("first_name", "middle_name", "last_name",
                                             "employee_id", "username").alias("disp"),
                     F.coalesce("employee_id", F.lit("")).alias("emp"))
    mk = u.select(F.col("user_id").alias("created_by"), F.col("disp").alias("maker_display"),
                  F.col("emp").alias("maker_employee_id"))
    ck = u.select(F.col("user_id").alias("approved_by"), F.col("disp").alias("checker_display"),
                  F.col("emp").alias("checker_employee_id"))
    j = orders.select("order_id", "created_by", "approved_by") \
        .join(mk, "created_by", "left").join(ck, "approved_by", "left")
    e = F.lit("")
    return j.select("order_id",
                    F.coalesce("maker_display", e).alias("maker_display"),
                    F.coalesce("maker_employee_id", e).alias("maker_employee_id"),
                    F.coalesce("checker_display", e).alias("checker_display"),
                    F.coalesce("checker_employee_id", e).alias("checker_employee_id"))


def distinct_fills(fills: DataFrame) -> DataFrame:
    """One row per trade_id (repeated deliveries are identical copies, so a
    hash ``distinct()`` on the row collapses them)."""
    return fills.distinct()


def trade_value(q: Column | None = None, p: Column | None = None) -> Column:
    return (q if q is not None else F.col("quantity")) * (p if p is not None else F.col("price"))


def total_cost() -> Column:
    return trade_value() + F.col("commission") + F.col("tax") + F.col("other_charges")


def trade_costs(fills: DataFrame) -> DataFrame:
    used = fills.select("trade_id", "order_id", "quantity", "price", "commission", "tax", "other_charges")
    return distinct_fills(used).select("trade_id", "order_id", trade_value().alias("trade_value"),
                                       total_cost().alias("total_cost"))


def _day_window(df: DataFrame, c: str, date_from, date_to) -> DataFrame:
    d = F.to_date(F.col(c))
    if given(date_from):
        df = df.where(d >= F.lit(date_from).cast("date"))
    if given(date_to):
        df = df.where(d <= F.lit(date_to).cast("date"))
    return df


def trade_list(fills: DataFrame, side=None, date_from=None, date_to=None,
               search=None) -> DataFrame:
    df = fills
    if given(side):
        df = df.where(F.col("side") == side)
    df = _day_window(df, "executed_at", date_from, date_to)
    if given(search):
        df = df.where(contains_ci(["trade_id", "symbol", "executed_by_name"], search))
    return (distinct_fills(df.select("trade_id", "order_id", "symbol", "side", "quantity", "price",
                                     "executed_at", "executed_by_name"))
            .orderBy(F.col("executed_at").desc(), F.col("trade_id")))


def group_member_ids(members: DataFrame, group_name: str) -> DataFrame:
    return (active_memberships(members).where(F.col("group_name") == group_name)
            .select("user_id").distinct())


def _top_k_ids(df: DataFrame, owner: str, id_col: str, order: list[Column], k: int,
               name: str) -> DataFrame:
    """Per owner, up to ``k`` ids in ``order`` as an array (per-key group
    limit before the shuffle; at most k rows per owner are collected)."""
    w = Window.partitionBy(owner).orderBy(*order)
    ranked = df.select(owner, id_col, F.row_number().over(w).alias("_r")).where(F.col("_r") <= k)
    return (ranked.groupBy(owner)
            .agg(F.array_sort(F.collect_list(F.struct("_r", id_col))).alias("_a"))
            .select(F.col(owner).alias("user_id"),
                    F.transform("_a", lambda x: x[id_col]).alias(name)))


def maker_dashboard(orders: DataFrame, portfolios: DataFrame, members: DataFrame,
                    k: int = 5) -> DataFrame:
    makers = group_member_ids(members, "Makers")
    oc = (orders.groupBy(F.col("created_by").alias("user_id"))
          .agg(F.count_if(F.col("status") == "DRAFT").alias("draft_orders"),
               F.count_if(F.col("status") == "PENDING_APPROVAL").alias("pending_orders")))
    pc = (portfolios.groupBy(F.col("created_by").alias("user_id"))
          .agg(F.count_if(F.col("status") == "DRAFT").alias("draft_portfolios"),
               F.count_if(F.col("status") == "PENDING_APPROVAL").alias("pending_portfolios")))
    ro = _top_k_ids(orders.where(F.col("status") == "REJECTED"), "created_by", "order_id",
                    [F.col("updated_at").desc(), F.col("order_id")], k, "rejected_orders")
    rp = _top_k_ids(portfolios.where(F.col("status") == "REJECTED"), "created_by", "code",
                    [F.col("updated_at").desc(), F.col("code")], k, "rejected_portfolios")
    empty = F.array().cast("array<string>")
    j = (makers.join(oc, "user_id", "left").join(pc, "user_id", "left")
         .join(ro, "user_id", "left").join(rp, "user_id", "left"))
    z = F.lit(0).cast("bigint")
    return j.select("user_id",
                    F.coalesce("draft_orders", z).alias("draft_orders"),
                    F.coalesce("pending_orders", z).alias("pending_orders"),
                    F.coalesce("draft_portfolios", z).alias("draft_portfolios"),
                    F.coalesce("pending_portfolios", z).alias("pending_portfolios"),
                    F.coalesce("rejected_orders", empty).alias("rejected_orders"),
                    F.coalesce("rejected_portfolios", empty).alias("rejected_portfolios"))


def checker_dashboard(orders: DataFrame, portfolios: DataFrame, members: DataFrame,
                      k: int = 5) -> DataFrame:
    """Per checker: items pending approval made by others (total pending
    minus their own, no cross product), and their latest decisions."""
    checkers = group_member_ids(members, "Checkers")
    pend_o = orders.where(F.col("status") == "PENDING_APPROVAL")
    pend_p = portfolios.where(F.col("status") == "PENDING_APPROVAL")
    total_o = pend_o.select(F.count(F.lit(1))).scalar()
    total_p = pend_p.select(F.count(F.lit(1))).scalar()
    own_o = pend_o.groupBy(F.col("created_by").alias("user_id")).agg(F.count(F.lit(1)).alias("oo"))
    own_p = pend_p.groupBy(F.col("created_by").alias("user_id")).agg(F.count(F.lit(1)).alias("op"))
    ao = _top_k_ids(orders.where(F.col("status") == "APPROVED"), "approved_by", "order_id",
                    [F.col("approved_at").desc(), F.col("order_id")], k, "approved_orders")
    ro = _top_k_ids(orders.where(F.col("status") == "REJECTED"), "approved_by", "order_id",
                    [F.col("approved_at").desc(), F.col("order_id")], k, "rejected_orders")
    ap = _top_k_ids(portfolios.where(F.col("status") == "ACTIVE"), "reviewed_by", "code",
                    [F.col("reviewed_at").desc(), F.col("code")], k, "approved_portfolios")
    rp = _top_k_ids(portfolios.where(F.col("status") == "REJECTED"), "reviewed_by", "code",
                    [F.col("reviewed_at").desc(), F.col("code")], k, "rejected_portfolios")
    empty = F.array().cast("array<string>")
    j = (checkers.join(own_o, "user_id", "left").join(own_p, "user_id", "left")
         .join(ao, "user_id", "left").join(ro, "user_id", "left")
         .join(ap, "user_id", "left").join(rp, "user_id", "left"))
    return j.select(
        "user_id",
        (total_o - F.coalesce("oo", F.lit(0))).cast("bigint").alias("pending_orders"),
        (total_p - F.coalesce("op", F.lit(0))).cast("bigint").alias("pending_portfolios"),
        *[F.coalesce(c, empty).alias(c) for c in
          ("approved_orders", "rejected_orders", "approved_portfolios", "rejected_portfolios")])


def admin_overview(orders: DataFrame, portfolios: DataFrame, users: DataFrame) -> DataFrame:
    """One row: orders, portfolios, active users, pending items. Each figure
    is one aggregate scan, combined as scalar subqueries."""
    o = orders.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("status") == "PENDING_APPROVAL").alias("p"))
    p = portfolios.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("status") == "PENDING_APPROVAL").alias("p"))
    u = users.agg(F.count_if(F.col("is_active")).alias("n"))
    return u.select(
        o.select("n").scalar().alias("total_orders"),
        p.select("n").scalar().alias("total_portfolios"),
        F.col("n").alias("active_users"),
        o.select("p").scalar().alias("pending_orders"),
        p.select("p").scalar().alias("pending_portfolios"))


def fill_rollup(orders: DataFrame, fills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-order roll-up, fills whose order does not exist)."""
    f = distinct_fills(fills.select("trade_id", "order_id", "quantity", "price", "commission"))
    per = f.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("fq"),
        F.sum(trade_value()).alias("fv"),
        F.sum("commission").alias("fc"),
        F.count(F.lit(1)).alias("nf"))
    j = orders.select("order_id", "quantity").join(per, "order_id", "left")
    filled = F.coalesce("fq", F.lit(0).cast("bigint"))
    avg = F.when(F.col("fq").isNotNull() & (F.col("fq") != 0),
                 F.round(F.col("fv") / F.col("fq"), 2)).cast("decimal(12,2)")
    state = (F.when((filled >= F.col("quantity")) & (F.col("quantity") > 0), "FILLED")
             .when(filled > 0, "PARTIALLY_FILLED").otherwise("NONE"))
    rollup = j.select("order_id", "quantity", filled.alias("filled_quantity"),
                      avg.alias("average_price"),
                      F.coalesce("fc", F.lit(0).cast("decimal(20,2)")).alias("commission"),
                      state.alias("fill_state"))
    orphans = distinct_fills(fills.join(orders.select("order_id"), "order_id", "left_anti"))
    return rollup, orphans


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def trade_history(fills: DataFrame, orders: DataFrame, date_from=None, date_to=None) -> DataFrame:
    used = fills.select("trade_id", "order_id", "symbol", "side", "quantity", "price", "commission", "tax",
                        "other_charges", "executed_at")
    f = distinct_fills(_day_window(used, "executed_at", date_from, date_to))
    o = orders.select("order_id", "portfolio_id", "client_id")
    return (f.join(o, "order_id", "left")
            .select("trade_id", "order_id", "portfolio_id", "client_id", "symbol", "side",
                    "quantity", "price", trade_value().alias("trade_value"),
                    total_cost().alias("total_cost"), "executed_at")
            .orderBy("executed_at", "trade_id"))


# Actions checked one by one against the current order row.
JUDGED_ACTIONS = ["EDIT", "SUBMIT", "DELETE", "APPROVE", "REJECT"]


def order_denial_reasons(commands: DataFrame, orders: DataFrame, users: DataFrame,
                         members: DataFrame, rights: DataFrame) -> DataFrame:
    """Whether each order action request may run against the current order
    table, with the first failed rule."""
    c = commands.where((F.col("object_type") == "ORDER") & F.col("action").isin(*JUDGED_ACTIONS))
    o = orders.select(F.col("order_id").alias("object_id"), "status", "created_by",
                      F.lit(True).alias("_exists"))
    appr = holders(users, members, rights, "order", "approve") \
        .select(F.col("user_id").alias("actor"), F.lit(True).alias("_right"))
    j = c.join(o, "object_id", "left").join(appr, "actor", "left")
    exists = F.coalesce("_exists", F.lit(False))
    creator = F.coalesce(F.col("actor") == F.col("created_by"), F.lit(False))
    maker_action = F.col("action").isin("EDIT", "SUBMIT", "DELETE")
    reason = (F.when(~exists, F.lit("order not found"))
              .when(maker_action & (F.col("status") != "DRAFT"),
                    F.concat(F.lit("order is "), F.col("status"), F.lit(", not DRAFT")))
              .when(maker_action & ~creator, F.lit("only the creator may do this"))
              .when(~maker_action & (F.col("status") != "PENDING_APPROVAL"),
                    F.concat(F.lit("order is "), F.col("status"), F.lit(", not PENDING_APPROVAL")))
              .when(~maker_action & creator, F.lit("the creator may not approve or reject"))
              .when(~maker_action & ~F.coalesce("_right", F.lit(False)),
                    F.lit("no approve right on orders")))
    return j.select("command_id", "object_id", "action", reason.isNull().alias("allowed"),
                    reason.alias("reason"))


ORDER_NUMBER_PATTERN = r"^ORD-[0-9]{6}$"   # sequential order numbers, ORD-000001


def new_order_requests(commands: DataFrame) -> DataFrame:
    """Distinct new order ids (ORDER CREATE commands) at their first (ts, command_id)."""
    c = commands.where((F.col("object_type") == "ORDER") & (F.col("action") == "CREATE"))
    return (c.groupBy("object_id")
            .agg(F.min(F.struct("ts", "command_id")).alias("f"))
            .select("object_id", F.col("f.ts").alias("first_ts"),
                    F.col("f.command_id").alias("first_command_id")))


def assign_order_numbers(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """ORD-nnnnnn numbers for new orders, continuing after the highest existing one."""
    existing = (orders.where(F.col("order_id").rlike(ORDER_NUMBER_PATTERN))
                .select(F.max(F.substring("order_id", 5, 6).cast("long")).alias("m")))
    m = F.coalesce(existing.scalar(), F.lit(0).cast("long"))
    new = new_order_requests(commands)
    pos = with_global_position(new, [F.col("first_ts"), F.col("first_command_id")], "n")
    return pos.select("object_id",
                      F.concat(F.lit("ORD-"), F.format_string("%06d", m + F.col("n")))
                      .alias("order_number"),
                      "first_ts")


def stable_id(prefix: Column, key: Column, first_ts: Column) -> Column:
    """PREFIX-yyyyMMdd-XXXXXXXX from the key's first time and a hash of the key."""
    return F.concat(prefix, F.lit("-"), F.date_format(first_ts, "yyyyMMdd"), F.lit("-"),
                    F.upper(F.substring(F.sha2(key, 256), 1, 8)))


def order_stable_ids(commands: DataFrame) -> DataFrame:
    """Stable ids of new orders."""
    return new_order_requests(commands).select(
        "object_id", "first_ts",
        stable_id(F.lit("ORD"), F.col("object_id"), F.col("first_ts")).alias("order_id"))


def record_stable_ids(commands: DataFrame, fills: DataFrame, transactions: DataFrame) -> DataFrame:
    """Stable ids of new portfolios (PF) and reports (RPT), of trades (TRD) and of ledger
    transactions (TXN), each from the rows of its own key alone."""
    created = commands.where((F.col("action") == "CREATE")
                             & F.col("object_type").isin("PORTFOLIO", "REPORT"))
    keys = created.select(
        F.when(F.col("object_type") == "PORTFOLIO", "PF").otherwise("RPT").alias("prefix"),
        F.col("object_id").alias("source_key"), "ts")
    for prefix, rows, key, ts in (("TRD", fills, "trade_id", "executed_at"),
                                  ("TXN", transactions, "transaction_id", "transaction_date")):
        keys = keys.unionByName(rows.select(F.lit(prefix).alias("prefix"),
                                            F.col(key).alias("source_key"), F.col(ts).alias("ts")))
    first = keys.groupBy("prefix", "source_key").agg(F.min("ts").alias("first_ts"))
    return first.select("*", stable_id(F.col("prefix"), F.col("source_key"), F.col("first_ts"))
                        .alias("stable_id"))


def order_detail(orders: DataFrame, portfolios: DataFrame, static: DataFrame, users: DataFrame,
                 order_id: str | None = None) -> DataFrame:
    """Orders (or one) with portfolio code, client, broker, maker and checker by name; unknown
    ones are NULL. When counterparties share a code, the first delivered one names it."""
    df = orders if order_id is None else orders.where(F.col("order_id") == order_id)
    parties = (static.where(F.col("kind") == "COUNTERPARTY").groupBy("code")
               .agg(F.min_by("name", "record_id").alias("name")))

    def names(rows: DataFrame, key: str, name: str, to: str, alias: str) -> DataFrame:
        return rows.select(F.col(key).alias(to), F.col(name).alias(alias))

    return (df.join(names(portfolios, "portfolio_id", "code", "portfolio_id", "portfolio_code"),
                    "portfolio_id", "left")
            .join(names(parties, "code", "name", "client_id", "client_name"), "client_id", "left")
            .join(names(parties, "code", "name", "broker_code", "broker_name"), "broker_code", "left")
            .join(names(users, "user_id", "username", "created_by", "maker"), "created_by", "left")
            .join(names(users, "user_id", "username", "approved_by", "checker"), "approved_by", "left")
            .select("order_id", "status", "symbol", "side", "order_type", "quantity", "price",
                    "portfolio_code", "client_name", "broker_name", "maker", "checker", "created_at"))


def broker_activity(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Per broker and UTC month of execution: orders filled, fills, filled
    quantity, gross notional, commission and all charges. Fills of unknown
    orders count under a NULL broker."""
    used = fills.select("trade_id", "order_id", "quantity", "price", "commission", "tax", "other_charges", "executed_at")
    f = distinct_fills(used).join(orders.select("order_id", "broker_code"), "order_id", "left")
    return f.groupBy("broker_code", F.trunc(F.to_date("executed_at"), "month").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("fills"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum(trade_value()).alias("notional"),
        F.sum("commission").alias("commission"),
        F.sum(F.col("commission") + F.col("tax") + F.col("other_charges")).alias("charges"))
