"""Role-based access: rules, permission maps and checks for all users at once.

A user holds rights through group memberships; a group holds rights rows,
one per object (``permission_name``) with five action flags. All checks are
joins and aggregations over the whole user table; nothing is looked up one
user at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.functions.columns import blank, display_name, full_name
from deskbook.operators.temporal import outside_intervals

# The objects rights are granted on, and the five actions of each right.
OBJECTS = ["portfolio", "order", "trade", "holding", "report", "audit_log",
           "custom_field", "reference_data", "user"]
ACTIONS = ["view", "create", "edit", "delete", "approve"]

PHONE_PATTERN = r"^\+?1?[0-9]{9,15}$"       # optional '+', optional '1', 9-15 digits
PERMISSION_NAME_PATTERN = r"^[a-z_]+$"      # lower-case letters and underscores


def active_memberships(members: DataFrame) -> DataFrame:
    return members.where(F.col("is_active") & ~F.col("is_deleted"))


def active_rights(rights: DataFrame) -> DataFrame:
    return rights.where(F.col("is_active") & ~F.col("is_deleted"))


def _flags(prefix: str = "") -> list[str]:
    return [f"{prefix}can_{a}" for a in ACTIONS]


def acl_rules(users: DataFrame, members: DataFrame, rights: DataFrame) -> DataFrame:
    """One row per distinct (user, rights row) linked through an active
    membership of an active user; flags copy the rights row."""
    u = users.where(F.col("is_active")).select("user_id")
    m = active_memberships(members).select("user_id", "group_id").distinct()
    r = active_rights(rights).select("group_id", "permission_id", "permission_name", *_flags())
    return (u.join(m, "user_id").join(r, "group_id")
            .select("user_id", "permission_id", "group_id", "permission_name", *_flags())
            .dropDuplicates(["user_id", "permission_id"]))


def _codes_array(rights: DataFrame) -> F.Column:
    """Array of 'action_object' codes for the true flags of a rights row."""
    return F.filter(F.array(*[
        F.when(F.col(f"can_{a}"), F.concat(F.lit(f"{a}_"), F.col("permission_name")))
        for a in ACTIONS]), lambda x: x.isNotNull())


def user_permission_map(users: DataFrame, members: DataFrame, rights: DataFrame) -> DataFrame:
    """Per user, ``object_action -> bool`` (true if any rule grants it); users
    without any rule get the bare keys view..approve, all false."""
    rules = acl_rules(users, members, rights)
    entries = rules.select("user_id", F.explode(F.array(*[
        F.struct(F.concat(F.col("permission_name"), F.lit(f"_{a}")).alias("k"),
                 F.col(f"can_{a}").alias("v")) for a in ACTIONS])).alias("e"))
    per_key = (entries.groupBy("user_id", F.col("e.k").alias("k"))
               .agg(F.bool_or(F.col("e.v")).alias("v")))
    maps = (per_key.groupBy("user_id")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v"))))
                 .alias("permissions")))
    default = F.map_from_arrays(F.array(*[F.lit(a) for a in ACTIONS]),
                                F.array(*[F.lit(False) for _ in ACTIONS]))
    return (users.select("user_id").join(maps, "user_id", "left")
            .select("user_id", F.coalesce("permissions", default).alias("permissions")))


def granted(users: DataFrame, members: DataFrame, rights: DataFrame,
            require_active_user: bool = False) -> DataFrame:
    """(user_id, object, action) triples granted by some rule (flag true)."""
    m = active_memberships(members).select("user_id", "group_id").distinct()
    if require_active_user:
        m = m.join(users.where(F.col("is_active")).select("user_id"), "user_id", "left_semi")
    r = active_rights(rights).select(
        "group_id", F.col("permission_name").alias("object"),
        F.explode(F.array(*[F.when(F.col(f"can_{a}"), F.lit(a)) for a in ACTIONS]))
        .alias("action")).where(F.col("action").isNotNull()).distinct()
    return m.join(r, "group_id").select("user_id", "object", "action").distinct()


def holders(users: DataFrame, members: DataFrame, rights: DataFrame,
            obj: str, action: str) -> DataFrame:
    """User ids holding (obj, action): superusers, or through an active
    non-deleted membership of a group with an active right with the flag."""
    su = users.where(F.col("is_superuser")).select("user_id")
    m = active_memberships(members).select("user_id", "group_id")
    r = (active_rights(rights)
         .where((F.col("permission_name") == obj) & F.col(f"can_{action}"))
         .select("group_id").distinct())
    via_groups = m.join(r, "group_id", "left_semi").select("user_id")
    return su.unionByName(via_groups).distinct()


def permission_matrix(users: DataFrame, members: DataFrame, rights: DataFrame) -> DataFrame:
    """Every (user, object, action) check: superusers always allowed, granted
    rules allowed, everything else denied with a message."""
    # one SQL literal for the 45 (object, action) pairs: one call to build
    pairs = F.expr("array(" + ", ".join(
        f"named_struct('object', '{o}', 'action', '{a}')" for o in OBJECTS for a in ACTIONS) + ")")
    grid = users.select("user_id", "is_superuser", F.explode(pairs).alias("p")).select(
        "user_id", "is_superuser", "p.object", "p.action")
    g = granted(users, members, rights, require_active_user=True).withColumn("g", F.lit(True))
    j = grid.join(g, ["user_id", "object", "action"], "left")
    allowed = F.coalesce(F.col("is_superuser"), F.lit(False)) | F.coalesce(F.col("g"), F.lit(False))
    return j.select(
        "user_id", "object", "action", allowed.alias("allowed"),
        F.when(~allowed, F.concat(F.lit("Permission denied: "), F.col("object"), F.lit("_"),
                                  F.col("action"))).alias("message"))


def user_groups(users: DataFrame, members: DataFrame) -> DataFrame:
    u = users.where(F.col("is_active")).select("user_id")
    m = active_memberships(members).select("user_id", "group_id", "group_name")
    return u.join(m, "user_id").dropDuplicates(["user_id", "group_id"])


def effective_permissions(members: DataFrame, rights: DataFrame) -> DataFrame:
    """Distinct 'action_object' codes per user through active memberships."""
    m = active_memberships(members).select("user_id", "group_id").distinct()
    codes = (active_rights(rights)
             .select("group_id", F.explode(_codes_array(rights)).alias("code")).distinct())
    return m.join(codes, "group_id").select("user_id", "code").distinct()


def group_permission_codes(rights: DataFrame) -> DataFrame:
    """Per group: sorted distinct codes of its active rights (empty if none)."""
    active = F.col("is_active") & ~F.col("is_deleted")
    rows = rights.select(
        "group_id", "group_name",
        F.explode_outer(F.when(active, _codes_array(rights))).alias("code"))
    return (rows.groupBy("group_id")
            .agg(F.min("group_name").alias("group_name"),
                 F.array_sort(F.collect_set("code")).alias("codes")))


def memberships_valid_at(members: DataFrame, at: dt.datetime) -> DataFrame:
    t = F.lit(at).cast("timestamp")
    return (members.where((F.col("valid_from") <= t)
                          & (F.col("valid_until").isNull() | (t <= F.col("valid_until"))))
            .select("group_id", "user_id", "valid_from", "valid_until", "is_active")
            .distinct())


def rbac_counts(rights: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    r = (rights.groupBy("group_id")
         .agg(F.count_if(F.col("is_active") & ~F.col("is_deleted")).alias("active_rights")))
    act_users = users.where(F.col("is_active")).select("user_id")
    m_all = members.select("group_id").distinct()
    m_act = (active_memberships(members).join(act_users, "user_id", "left_semi")
             .groupBy("group_id").agg(F.countDistinct("user_id").alias("active_members")))
    groups = r.select("group_id").unionByName(m_all).distinct()
    return (groups.join(r, "group_id", "left").join(m_act, "group_id", "left")
            .select("group_id",
                    F.coalesce("active_rights", F.lit(0)).cast("bigint").alias("active_rights"),
                    F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members")))


def locked_accounts(users: DataFrame, at: dt.datetime) -> DataFrame:
    t = F.lit(at).cast("timestamp")
    until = F.col("account_locked_until")
    expired = until.isNotNull() & (t >= until)
    return users.select(
        "user_id",
        (until.isNotNull() & (t < until)).alias("locked"),
        F.when(expired, F.lit(None).cast("timestamp")).otherwise(until).alias("locked_until"),
        F.when(expired, F.lit(0)).otherwise(F.col("failed_login_attempts"))
        .cast("int").alias("failed_login_attempts"))


def user_display_names(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        full_name("first_name", "middle_name", "last_name").alias("full_name"),
        display_name("first_name", "middle_name", "last_name", "employee_id", "username")
        .alias("display_name"))


def rbac_checks(users: DataFrame, members: DataFrame, rights: DataFrame) -> DataFrame:
    """Findings: bad phone formats, short names, bad permission names, and
    repeated membership or rights pairs."""
    phone = F.col("phone")
    bad_phone = (users.where(phone.isNotNull() & (phone != "") & ~phone.rlike(PHONE_PATTERN))
                 .select(F.lit("phone_format").alias("rule"),
                         F.col("user_id").cast("string").alias("item")))
    short = (users.where((F.length(F.trim("first_name")) < 2)
                         | (F.length(F.trim("last_name")) < 2)
                         | blank("first_name") | blank("last_name"))
             .select(F.lit("name_short").alias("rule"),
                     F.col("user_id").cast("string").alias("item")))
    bad_perm = (rights.where(~F.coalesce(F.col("permission_name").rlike(PERMISSION_NAME_PATTERN),
                                         F.lit(False)))
                .select(F.lit("permission_name_format").alias("rule"),
                        F.col("permission_id").cast("string").alias("item")))
    dup_m = (members.groupBy("group_id", "user_id").count().where("count > 1")
             .select(F.lit("duplicate_membership").alias("rule"),
                     F.concat_ws(":", F.col("group_id").cast("string"),
                                 F.col("user_id").cast("string")).alias("item")))
    dup_r = (rights.groupBy("group_id", "permission_name").count().where("count > 1")
             .select(F.lit("duplicate_right").alias("rule"),
                     F.concat_ws(":", F.col("group_id").cast("string"),
                                 F.col("permission_name")).alias("item")))
    return bad_phone.unionByName(short).unionByName(bad_perm).unionByName(dup_m) \
        .unionByName(dup_r).distinct()


def has_any_permission(users: DataFrame, members: DataFrame, rights: DataFrame,
                       codes: list[str]) -> DataFrame:
    """Per user, whether they hold any of the permission ``codes``, such as approve_order."""
    held = (effective_permissions(members, rights).where(F.col("code").isin(*codes))
            .select("user_id").distinct().withColumn("_held", F.lit(True)))
    return users.select("user_id").join(held, "user_id", "left").select(
        "user_id", F.coalesce("_held", F.lit(False)).alias("allowed"))


def has_any_role(users: DataFrame, members: DataFrame, roles: list[str]) -> DataFrame:
    """Per user, whether an active membership puts them in any of the groups named ``roles``."""
    held = (active_memberships(members).where(F.col("group_name").isin(*roles))
            .select("user_id").distinct().withColumn("_held", F.lit(True)))
    return users.select("user_id").join(held, "user_id", "left").select(
        "user_id", F.coalesce("_held", F.lit(False)).alias("allowed"))


def lapsed_approvals(log: DataFrame, members: DataFrame, role: str) -> DataFrame:
    """Approvals by users whose membership of the group ``role`` was not in force at that moment.

    Flags of a membership tell today's state and don't count. Events are made distinct last, when
    only the findings are left of the log.
    """
    approvals = log.where((F.col("action") == "APPROVE") & F.col("user_id").isNotNull()) \
        .select("id", "ts", "user_id", "object_type", "object_id")
    held = members.where(F.col("group_name") == role)
    found = outside_intervals(approvals, held, "user_id", "ts", "valid_from", "valid_until").distinct()
    ever = held.select("user_id").distinct().withColumn("_ever", F.lit(True))
    return found.join(ever, "user_id", "left").select(
        "id", "ts", "user_id", "object_type", "object_id",
        F.when(F.col("_ever"), F.lit("NOT_IN_FORCE")).otherwise(F.lit("NEVER_MEMBER")).alias("finding"))


def forbidden_portfolio_views(requests: DataFrame, portfolios: DataFrame, users: DataFrame,
                              members: DataFrame, rights: DataFrame) -> DataFrame:
    """Users who opened pages of portfolios that are neither active nor their own, without the
    right to approve portfolios.

    Requests are counted per user name and page before they meet any other table, so a busy user
    is a row per page by then.
    """
    pages = (requests.where((F.col("method") == "GET") & (F.col("status_code") == 200)
                            & F.col("path").startswith("/portfolio/"))
             .groupBy("username", "path")
             .agg(F.count(F.lit(1)).alias("views"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    closed = portfolios.where(~F.col("status").eqNullSafe("ACTIVE")).select(
        "portfolio_id", "created_by", F.concat(F.lit("/portfolio/"), "code", F.lit("/")).alias("path"))
    return (pages.join(closed, "path").join(users.select("user_id", "username"), "username")
            .where(~F.col("created_by").eqNullSafe(F.col("user_id")))
            .join(holders(users, members, rights, "portfolio", "approve"), "user_id", "left_anti")
            .select("user_id", "portfolio_id", "views", "first_ts", "last_ts"))
