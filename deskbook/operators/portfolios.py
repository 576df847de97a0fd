"""Portfolio lists, dashboards, visibility, approval worklists and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskbook.functions.columns import blank, contains_ci, given
from deskbook.functions.maps import ARROW
from deskbook.operators.access import holders
from deskbook.operators.orders import group_member_ids, viewer_holds
from deskbook.operators.valuation import holding_totals

# Checker sets up to this many users are broadcast to pair with pending
# portfolios; larger sets are paired through a bucketed, shuffled product.
BROADCAST_CHECKERS_MAX = 200_000
PAIR_BUCKETS = 64

# Fields an update request may change, in the order change text lists them.
UPDATABLE_FIELDS = ["name", "description", "currency", "manager", "portfolio_client",
                    "portfolio_group"]
# Fields a new-portfolio request must carry, in the order they are checked.
REQUIRED_NEW_FIELDS = ["code", "name", "currency", "manager"]


def _names(users: DataFrame, key: str, name: str) -> DataFrame:
    return users.select(F.col("user_id").alias(key), F.col("username").alias(name))


def _given_id(v) -> bool:
    return v is not None and v != "" and v != 0


def portfolio_list(portfolios: DataFrame, users: DataFrame, status=None, currency=None,
                   created_by=None, search=None) -> DataFrame:
    df = portfolios
    if given(status):
        df = df.where(F.col("status") == status)
    if given(currency):
        df = df.where(F.col("currency") == currency)
    if _given_id(created_by):
        df = df.where(F.col("created_by") == int(created_by))
    if given(search):
        df = df.where(contains_ci(["code", "name", "manager"], search))
    df = (df.join(_names(users, "created_by", "created_by_name"), "created_by", "left")
          .join(_names(users, "submitted_by", "submitted_by_name"), "submitted_by", "left")
          .join(_names(users, "reviewed_by", "reviewed_by_name"), "reviewed_by", "left"))
    return (df.select("portfolio_id", "code", "name", "currency", "manager", "status",
                      "created_at", "created_by_name", "submitted_by_name", "reviewed_by_name")
            .orderBy(F.col("created_at").desc(), F.col("portfolio_id").desc()))


def pending_approvals(portfolios: DataFrame, users: DataFrame) -> DataFrame:
    df = portfolios.where(F.col("status") == "PENDING_APPROVAL")
    df = df.join(_names(users, "submitted_by", "submitted_by_name"), "submitted_by", "left")
    return (df.select("portfolio_id", "code", "name", "created_by", "submitted_for_approval_at",
                      "submitted_by_name")
            .orderBy(F.col("submitted_for_approval_at").desc_nulls_last(), "portfolio_id"))


def approval_worklist(portfolios: DataFrame, members: DataFrame,
                      checker_count: int | None = None) -> DataFrame:
    """Every (pending portfolio, eligible checker) pair: members of Checkers
    who did not create it.

    The result is a product by definition. A checker set of checked size is
    broadcast; a larger one is paired through ``PAIR_BUCKETS`` buckets so the
    product is spread over many tasks instead of one.
    """
    checkers = group_member_ids(members, "Checkers").select(F.col("user_id").alias("checker_id"))
    pend = portfolios.where(F.col("status") == "PENDING_APPROVAL") \
        .select("portfolio_id", "code", "created_by")
    eligible = F.col("created_by").isNull() | (F.col("created_by") != F.col("checker_id"))
    n = checker_count if checker_count is not None else checkers.count()
    if n <= BROADCAST_CHECKERS_MAX:
        pairs = pend.join(F.broadcast(checkers), eligible, "inner")
    else:
        b = PAIR_BUCKETS
        ck = checkers.withColumn("_b", F.pmod(F.hash("checker_id"), F.lit(b)))
        pe = pend.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(b - 1))))
        pairs = pe.join(ck, "_b").where(eligible)
    return pairs.select("portfolio_id", "code", "checker_id")


def dashboard_stats(portfolios: DataFrame) -> DataFrame:
    active = (F.col("status") == "ACTIVE") & F.coalesce(F.col("is_active"), F.lit(False))
    agg = portfolios.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(active).alias("active"),
        F.count_if(F.col("status") == "PENDING_APPROVAL").alias("pending"),
        F.sum(F.when(active, F.col("cash_balance"))).alias("cash"))
    value = F.coalesce(F.bround(F.col("cash") / F.lit(1000000), 1), F.lit(0)).cast("double")
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.bround(F.col("active").cast("decimal(20,0)") * 100 / F.col("total"), 1).cast("double"))
    return agg.select("total", "active", "pending", value.alias("value_millions"),
                      pct.alias("active_pct"))


def period_change(portfolios: DataFrame) -> DataFrame:
    """Portfolios created per UTC month, every month from first to last, with
    the change against the month before."""
    counts = (portfolios.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("created")))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("month"))
    prev_counts = counts.select(F.add_months("month", 1).alias("month"),
                                F.col("created").alias("prev"))
    first = span.select("lo")
    j = (months.join(counts, "month", "left").join(prev_counts, "month", "left")
         .join(first.select(F.col("lo").alias("month"), F.lit(True).alias("_first")), "month",
               "left"))
    created = F.coalesce("created", F.lit(0)).cast("bigint")
    previous = F.when(F.col("_first").isNull(), F.coalesce("prev", F.lit(0))).cast("bigint")
    pct = F.when(previous.isNull() | (previous == 0), F.lit(None)).otherwise(
        F.round((created - previous).cast("decimal(20,0)") * 100 / previous, 1).cast("double"))
    return j.select("month", created.alias("created"), previous.alias("previous"),
                    pct.alias("change_pct"))


def recent_portfolios(portfolios: DataFrame, k: int = 10) -> DataFrame:
    top = portfolios.orderBy(F.col("created_at").desc(), F.col("portfolio_id").desc()).limit(k)
    # the window runs over the k rows kept by the limit, never the table
    ranked = top.select("*", F.row_number().over(
        Window.orderBy(F.col("created_at").desc(), F.col("portfolio_id").desc())).alias("rank"))
    return ranked.select(F.col("rank").cast("int"), "portfolio_id", "code", "name", "status",
                         "created_at")


def four_eyes_breaches(portfolios: DataFrame) -> DataFrame:
    return (portfolios.where(F.col("reviewed_by").isNotNull()
                             & (F.col("reviewed_by") == F.col("created_by")))
            .select("portfolio_id", "code", "status", "created_by", "reviewed_by", "reviewed_at"))


def portfolio_status_breakdown(portfolios: DataFrame) -> DataFrame:
    return portfolios.groupBy("status").agg(F.count(F.lit(1)).alias("portfolios"))


def portfolio_currencies(portfolios: DataFrame) -> DataFrame:
    return (portfolios.where(F.col("currency").isNotNull() & (F.col("currency") != ""))
            .select("currency").distinct().orderBy("currency"))


def visible_portfolios(portfolios: DataFrame, users: DataFrame, members: DataFrame,
                       rights: DataFrame, viewer: int, status=None, search=None) -> DataFrame:
    """Portfolios one viewer may see: all for approvers, their own for
    creators, their own ACTIVE ones otherwise."""
    can_approve = viewer_holds(users, members, rights, "portfolio", "approve", viewer)
    can_create = viewer_holds(users, members, rights, "portfolio", "create", viewer)
    own = F.coalesce(F.col("created_by") == F.lit(viewer).cast("long"), F.lit(False))
    visible = (F.when(can_approve, F.lit(True))
               .when(can_create, own)
               .otherwise(own & (F.col("status") == "ACTIVE")))
    df = portfolios.where(visible)
    if given(status):
        df = df.where(F.col("status") == status)
    if given(search):
        df = df.where(contains_ci(["code", "name", "description"], search))
    return df.select("portfolio_id", "code", "name", "status")


def portfolio_status_counts(portfolios: DataFrame, users: DataFrame, members: DataFrame,
                            rights: DataFrame) -> DataFrame:
    """For every user, counts of the portfolios they can see. Approvers see
    the global totals; others see counts of their own portfolios. No
    user × portfolio pairs are formed."""
    def counts(df: DataFrame) -> list[Column]:
        return [F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("status") == "DRAFT").alias("draft"),
                F.count_if(F.col("status") == "PENDING_APPROVAL").alias("pending"),
                F.count_if(F.col("status") == "ACTIVE").alias("active")]

    totals = portfolios.agg(*counts(portfolios))
    own = portfolios.groupBy(F.col("created_by").alias("user_id")).agg(*counts(portfolios))
    appr = holders(users, members, rights, "portfolio", "approve") \
        .select("user_id", F.lit(True).alias("_a"))
    crea = holders(users, members, rights, "portfolio", "create") \
        .select("user_id", F.lit(True).alias("_c"))
    j = (users.select("user_id").join(appr, "user_id", "left").join(crea, "user_id", "left")
         .join(own, "user_id", "left"))
    z = F.lit(0).cast("bigint")

    def pick(c: str) -> Column:
        mine = F.coalesce(F.col(c), z)
        mine_active = F.coalesce(F.col("active"), z)
        if c == "total":
            other = mine_active
        elif c == "active":
            other = mine_active
        else:
            other = z
        return (F.when(F.col("_a").isNotNull(), totals.select(c).scalar())
                .when(F.col("_c").isNotNull(), mine).otherwise(other)).cast("bigint").alias(c)

    return j.select("user_id", pick("total"), pick("draft"), pick("pending"), pick("active"))


def portfolio_action_flags(portfolios: DataFrame, users: DataFrame, members: DataFrame,
                           rights: DataFrame, viewer: int) -> DataFrame:
    may = viewer_holds(users, members, rights, "portfolio", "approve", viewer)
    own = F.coalesce(F.col("created_by") == F.lit(viewer).cast("long"), F.lit(False))
    draft_own = F.coalesce((F.col("status") == "DRAFT") & own, F.lit(False))
    pend = F.coalesce((F.col("status") == "PENDING_APPROVAL") & ~own & may, F.lit(False))
    return portfolios.select("portfolio_id", "status", draft_own.alias("can_edit"),
                             draft_own.alias("can_submit"), pend.alias("can_approve"),
                             pend.alias("can_reject"))


def editable_portfolios(portfolios: DataFrame, users: DataFrame) -> DataFrame:
    """Drafts and rejected portfolios, which their creators may still edit, with the reviewer's
    comment."""
    return (portfolios.where(F.col("status").isin("DRAFT", "REJECTED"))
            .join(_names(users, "created_by", "editor"), "created_by", "left")
            .select("portfolio_id", "code", "name", "status", "editor", "review_comments",
                    "updated_at"))


def portfolio_history(history: DataFrame, portfolios: DataFrame, users: DataFrame,
                      portfolio_id: int | None = None) -> DataFrame:
    """Recorded changes of portfolios (or of one), newest first, with the acting user's name."""
    df = history.where(F.col("kind") == "PORTFOLIO")
    if portfolio_id is not None:
        df = df.where(F.col("entity_id") == portfolio_id)
    return (df.withColumnRenamed("entity_id", "portfolio_id")
            .join(portfolios.select("portfolio_id", "code"), "portfolio_id", "left")
            .join(_names(users, "changed_by", "actor_name"), "changed_by", "left")
            .select("history_id", "portfolio_id", "code", "action", "status", "changes", "comments",
                    "changed_by", "actor_name", "changed_at")
            .orderBy(F.col("changed_at").desc(), F.col("history_id").desc()))


def portfolio_checks(portfolios: DataFrame, holdings: DataFrame) -> DataFrame:
    cap = portfolios.where(F.col("initial_capital") < 0).select(
        F.lit("capital_negative").alias("rule"), "portfolio_id",
        F.lit(None).cast("string").alias("symbol"), F.lit(1).cast("bigint").alias("n_rows"))
    per = holdings.groupBy("portfolio_id", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quantity") < 0).alias("neg"))
    neg = per.where(F.col("neg") > 0).select(F.lit("quantity_negative").alias("rule"),
                                             "portfolio_id", "symbol",
                                             F.col("neg").alias("n_rows"))
    dup = per.where(F.col("n") > 1).select(F.lit("duplicate_holding").alias("rule"),
                                           "portfolio_id", "symbol", F.col("n").alias("n_rows"))
    return cap.unionByName(neg).unionByName(dup)


def export_portfolio_rows(portfolios: DataFrame, users: DataFrame) -> DataFrame:
    """The nine-column portfolio export, newest first, all values text."""
    j = (portfolios.join(_names(users, "created_by", "creator"), "created_by", "left")
         .join(_names(users, "reviewed_by", "approver"), "reviewed_by", "left"))
    e = F.lit("")
    return (j.orderBy(F.col("created_at").desc(), "portfolio_id")
            .select("code", "name", F.coalesce("currency", e).alias("currency"),
                    F.coalesce("manager", e).alias("manager"),
                    F.col("cash_balance").cast("decimal(20,2)").cast("string").alias("cash_balance"),
                    "status", F.coalesce("creator", e).alias("created_by"),
                    F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("created_at"),
                    F.coalesce("approver", e).alias("approved_by")))


def new_portfolio_checks(commands: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Validate CREATE requests: first missing required field, code in use,
    or a code requested earlier in the same batch."""
    req = commands.where((F.col("object_type") == "PORTFOLIO") & (F.col("action") == "CREATE"))
    first = (req.groupBy("object_id")
             .agg(F.min(F.struct("seq", "command_id")).alias("_first")))
    codes = portfolios.select(F.col("code").alias("object_id")).distinct() \
        .withColumn("_exists", F.lit(True))
    j = req.join(first, "object_id").join(codes, "object_id", "left")
    missing = None
    for f in reversed(REQUIRED_NEW_FIELDS):
        cond = blank(F.col("fields")[f])
        missing = F.when(cond, F.lit(f"missing: {f}")) if missing is None else \
            F.when(cond, F.lit(f"missing: {f}")).otherwise(missing)
    err = (F.coalesce(missing, F.lit(None).cast("string")))
    is_first = (F.col("_first.seq") == F.col("seq")) & (F.col("_first.command_id") == F.col("command_id"))
    error = (F.when(err.isNotNull(), err)
             .when(F.col("_exists").isNotNull(), F.lit("exists"))
             .when(~is_first, F.lit("duplicate")))
    return j.select("command_id", F.col("object_id").alias("code"), error.isNull().alias("ok"),
                    error.alias("error"))


def portfolio_update_diffs(commands: DataFrame, portfolios: DataFrame) -> DataFrame:
    """For each UPDATE request on an existing code: 'f: old → new' for each
    field whose requested value differs from the current one."""
    upd = commands.where((F.col("object_type") == "PORTFOLIO") & (F.col("action") == "UPDATE"))
    cur = (portfolios.groupBy(F.col("code").alias("object_id"))
           .agg(F.min_by(F.struct(*UPDATABLE_FIELDS), F.col("portfolio_id")).alias("cur")))
    j = upd.join(cur, "object_id")
    parts = []
    for f in UPDATABLE_FIELDS:
        new = F.col("fields")[f]
        old = F.col("cur")[f]
        changed = F.coalesce(F.map_contains_key("fields", F.lit(f)), F.lit(False)) & \
            ~old.eqNullSafe(new)
        parts.append(F.when(changed, F.concat(F.lit(f"{f}: "), F.coalesce(old, F.lit("None")),
                                              F.lit(ARROW), F.coalesce(new, F.lit("None")))))
    arr = F.filter(F.array(*parts), lambda x: x.isNotNull())
    out = j.select("command_id", "object_id", arr.alias("_c"))
    return (out.where(F.size("_c") > 0)
            .select("command_id", "object_id", F.array_join("_c", "; ").alias("changes"),
                    F.size("_c").cast("int").alias("n_changed")))


def portfolio_by_code(portfolios: DataFrame, users: DataFrame, code: str) -> DataFrame:
    """One portfolio by exact code, with creator, submitter and reviewer names."""
    return portfolio_list(portfolios.where(F.col("code") == code), users)


def portfolio_by_id(portfolios: DataFrame, users: DataFrame, portfolio_id: int) -> DataFrame:
    return portfolio_list(portfolios.where(F.col("portfolio_id") == portfolio_id), users)


def portfolio_detail(portfolios: DataFrame, holdings: DataFrame, static: DataFrame, users: DataFrame,
                     portfolio_id: int | None = None, code: str | None = None) -> DataFrame:
    """Portfolios (or one, by id or code) with client and actors by name and holding totals.
    When counterparties share a code, the first delivered one names it."""
    df = portfolios
    if portfolio_id is not None:
        df = df.where(F.col("portfolio_id") == portfolio_id)
    if code is not None:
        df = df.where(F.col("code") == code)
    parties = static.where(F.col("kind") == "COUNTERPARTY").groupBy(F.col("code").alias("portfolio_client")).agg(
        F.min_by("name", "record_id").alias("client_name"))
    for key, name in (("created_by", "creator"), ("submitted_by", "submitter"), ("reviewed_by", "reviewer")):
        df = df.join(_names(users, key, name), key, "left")
    totals = holding_totals(holdings)
    return (df.join(parties, "portfolio_client", "left").join(totals, "portfolio_id", "left")
            .select("portfolio_id", "code", "name", "status", "client_name", "creator", "submitter", "reviewer", *[
                F.coalesce(c, F.lit(0)).cast(totals.schema[c].dataType).alias(c)
                for c in ("holdings", "total_value", "total_cost", "total_pnl")]))
