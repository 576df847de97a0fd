"""Generic list building blocks: paging, search with facets, date drill-down,
keyed upserts, per-table counts and display text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskbook.functions.columns import all_of, contains_ci, given
from deskbook.functions.ordering import with_global_position


def parse_page(page) -> int | None:
    """A page argument as an integer, or None when it is not one."""
    try:
        return int(str(page).strip())
    except (TypeError, ValueError):
        return None


# Pages ending within this many rows are cut from a top-k; deeper pages use
# global positions over the whole sorted frame.
TOP_K_PAGE_ROWS = 10_000


def paginate(df: DataFrame, order: list[Column], page="1", size: int = 25) -> DataFrame:
    """One page of ``df`` sorted by ``order`` (a total order). A page that is
    not an integer means 1; below 1 or past the last page means the last.
    Adds ``position``, ``page`` and ``pages``.

    The row count decides the page. A page ending within
    ``TOP_K_PAGE_ROWS`` rows is cut from a top-k (each task keeps its best
    rows, one merge of at most that many per task); deeper pages number the
    whole frame with distributed global positions."""
    n = df.count()
    last = max(1, -(-n // size))
    p = parse_page(page)
    chosen = 1 if p is None else (last if p < 1 or p > last else p)
    end = chosen * size
    if end <= TOP_K_PAGE_ROWS:
        top = df.orderBy(*order).limit(end)
        # the window runs over at most TOP_K_PAGE_ROWS rows kept by the limit
        pos = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    else:
        pos = with_global_position(df, order)
    return (pos.where((F.col("position") > end - size) & (F.col("position") <= end))
            .select("*", F.lit(chosen).alias("page"), F.lit(last).alias("pages"))
            .orderBy("position"))


def search_and_facet(df: DataFrame, search_cols: list[str], search: str | None = None,
                     facets: dict[str, object] | None = None) -> DataFrame:
    """Rows matching every given facet (equality; None or '' skipped) and,
    when a search text is given, containing it in any search column."""
    preds = [F.col(c) == v for c, v in (facets or {}).items() if given(v)]
    if given(search):
        preds.append(contains_ci(search_cols, search))
    return df.where(all_of(preds)) if preds else df


def date_drilldown(df: DataFrame, ts_col: str) -> DataFrame:
    """Row counts per year, month and day of a timestamp column: one pass
    over the rows gives day counts, which roll up to months and years."""
    days = (df.where(F.col(ts_col).isNotNull())
            .groupBy(F.to_date(ts_col).alias("d")).agg(F.count(F.lit(1)).alias("rows")))
    out = None
    for unit, start in (("year", F.trunc("d", "year")), ("month", F.trunc("d", "month")),
                        ("day", F.col("d"))):
        part = days.groupBy(start.alias("period_start")).agg(F.sum("rows").alias("rows")) \
            .select(F.lit(unit).alias("unit"), "period_start", F.col("rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def upsert(current: DataFrame, incoming: DataFrame, keys: list[str],
           mode: str = "update") -> DataFrame:
    """Merge by natural key. ``update``: incoming rows win; ``keep``: existing
    rows win (seed loads). Incoming rows are first reduced to one per key."""
    inc = incoming.dropDuplicates(keys)
    if mode == "update":
        return inc.unionByName(current.join(inc.select(*keys), keys, "left_anti"))
    if mode == "keep":
        return current.unionByName(inc.join(current.select(*keys), keys, "left_anti"))
    raise ValueError(f"unknown upsert mode: {mode}")


def truncate_text(c: Column, n: int) -> Column:
    """Text cut to ``n`` characters with '...' when longer."""
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def truncate_words(c: Column, n: int) -> Column:
    """The first ``n`` words of a text."""
    return F.array_join(F.slice(F.split(F.trim(c), r"\s+"), 1, n), " ")


def text_before_paren(c: Column) -> Column:
    """The text before the first '(', trimmed."""
    return F.trim(F.split_part(c, F.lit("("), F.lit(1)))


def default_dash(c: Column) -> Column:
    """'-' for NULL or '' text."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("-"))
